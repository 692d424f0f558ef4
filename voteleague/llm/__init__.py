"""Preparing text corpora for language-model training.

Duplicate removal, quality and language models, URL rules, source mixing,
vector search, sequence packing and token files, each as one Spark job over
a documents table. Nothing else in the package imports this subpackage.
"""
