"""DataFrame operators for each stage: catalog, extraction, labels, splits, sampling and evaluation."""
