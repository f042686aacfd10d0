"""Readers for folder trees, DICOM files, workbooks, image folders and tables."""
