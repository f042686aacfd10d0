"""End-to-end jobs that take input paths, run the operators, and write results and reports under ``out``.

Every table named in a job's docstring is a versioned folder; see ``scanprep.versions``.
"""
