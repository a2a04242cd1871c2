"""Preparing text corpora for language-model training: filters, de-duplication,
source mixing, tokenization, scoring and search, each as a Spark job."""
