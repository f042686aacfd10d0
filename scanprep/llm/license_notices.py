"""Templates for common licence notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)

# Fragments of the standard licence texts.
_MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction'
)
_MIT_GRANT = (
    f"{_MIT_OPENING}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_CONDITION = (
    "subject to the following conditions: The above copyright notice and this permission notice shall be included "
    "in all copies or substantial portions of the Software."
)
_MIT_DISCLAIMER = (
    'The software is provided "as is", without warranty of any kind, express or implied, including but not limited '
    "to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall "
    "the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of "
    "contract, tort or otherwise, arising from, out of or in connection with the software or the use or other "
    "dealings in the software."
)
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)
_BSD_TWO_CLAUSES = (
    f"{_BSD_OPENING}: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_NO_ENDORSEMENT = "may be used to endorse or promote products derived from this software without specific prior written permission"
_BSD_THREE_CLAUSES = (
    f"{_BSD_TWO_CLAUSES} Neither the name of the copyright holder nor the names of its contributors "
    f"{_BSD_NO_ENDORSEMENT}."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
    "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
    "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
_ISC_OPENING = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted"
)
_ISC_REST = (
    "provided that the above copyright notice and this permission notice appear in all copies. The software is "
    'provided "as is" and the author disclaims all warranties with regard to this software including all implied '
    "warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, "
    "indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, "
    "whether in an action of contract, negligence or other tortious action, arising out of or in connection with "
    "the use or performance of this software."
)

_SINGLE_LICENSES = {
    ("MIT", "permissive"): (
        "under the MIT License",
        "terms of the MIT License",
        _MIT_OPENING,
        f"{_MIT_GRANT}, {_MIT_CONDITION} {_MIT_DISCLAIMER}",
    ),
    ("MIT-0", "permissive"): (
        "under the MIT-0 License",
        "MIT No Attribution",
        f"{_MIT_GRANT}. {_MIT_DISCLAIMER}",
    ),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "permissive"): (
        "BSD 2-Clause License",
        _BSD_OPENING,
        _BSD_TWO_CLAUSES,
        f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}",
    ),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause License",
        _BSD_NO_ENDORSEMENT,
        _BSD_THREE_CLAUSES,
        f"{_BSD_THREE_CLAUSES} {_BSD_DISCLAIMER}",
    ),
    ("ISC", "permissive"): (
        "under the ISC License",
        _ISC_OPENING,
        f"{_ISC_OPENING}, {_ISC_REST}",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public '
        "License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those "
        "licenses.",
    ),
    ("Unlicense", "public_domain"): (
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "public_domain"): (
        "CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    ("LicenseRef-All-Rights-Reserved", "reserved"): (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CC_LICENSES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC-ND": "noncommercial",
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def iter_notices() -> Iterator[tuple[str, str, str]]:
    """Yield a ``(license, terms, text)`` tuple for each notice template."""
    for (name, terms), notices in _SINGLE_LICENSES.items():
        yield from (
            (name, terms, text)
            for text in (*notices, f"SPDX-License-Identifier: {name}")
        )
    for name, (variant, version) in _GNU_LICENSES.items():
        title = f"GNU {variant} Public License"
        header = (
            f"free software: you can redistribute it and/or modify it under the terms of the {title} as published by "
            f"the Free Software Foundation, either version {version} of the License"
        )
        for text in (
            f"{title}, version {version}",
            f"{title} v{version}",
            header,
            f"SPDX-License-Identifier: {name}",
        ):
            yield name, "copyleft", text
    for (code, terms), version in product(_CC_LICENSES.items(), _CC_VERSIONS):
        title = "Creative Commons " + "-".join(
            _CC_ELEMENTS[element] for element in code.split("-")
        )
        titles = dict.fromkeys([title, title.replace("NoDerivatives", "NoDerivs")])
        for prefix in (f"CC {code}", *titles, f"creativecommons.org/licenses/{code}"):
            yield f"CC-{code}-{version}", terms, f"{prefix} {version}"


def build_notice_templates(spark: SparkSession) -> DataFrame:
    """Return the notice templates as a DataFrame for ``scan_licenses``."""
    lines = F.explode(F.split(F.lit("\n".join(map("\t".join, iter_notices()))), "\n"))
    fields = (
        F.split("line", "\t")[i].alias(name)
        for i, name in enumerate(("license", "terms", "text"))
    )
    return spark.range(1, numPartitions=1).select(lines.alias("line")).select(*fields)
