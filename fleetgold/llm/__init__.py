"""Preparing text for training language models: packing, deduplication,
decontamination, filters and language identification, each as one Spark job."""
