"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and works on tables of any size:
quality rules, near-duplicate removal, packing, sharding, benchmark
decontamination, token counts, personal data, licences, secrets, a quality
classifier, URL filters, dataset manifests and phrases.  ``queries`` applies them to the tables of a data folder.
"""
