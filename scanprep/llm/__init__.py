"""Operators that prepare a text corpus for language model training.

They cover quality scoring, language identification, deduplication, benchmark decontamination, PII and
licence detection, URL filtering, source mixing and sharding. This subpackage uses the library's shared
helpers; nothing else in the library depends on it.
"""
