"""Operators that prepare text corpora for language-model training: language
identification, line and near-duplicate removal, benchmark decontamination,
toxicity scoring, licence scans, search, sharding, token files and packing.

Nothing outside this package depends on it."""
