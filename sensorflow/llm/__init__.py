"""Preparation of text corpora for language-model training.

Every operator takes the DataFrame it works on and returns a DataFrame; column
names are parameters, and columns the operator does not need are ignored. The
jobs in :mod:`sensorflow.llm.jobs` apply the operators to the corpus tables.

- ``toxicity``: classifier that identity terms cannot sway.
- ``quality``: ordinal regression on graded ratings.
- ``simhash``: near-duplicate documents by fingerprint distance.
- ``lines``: near-duplicate lines, removed from every text but one.
- ``phrases``: benchmark passages found through a positional index.
- ``licences``: licence notices by word-pair overlap.
- ``mixing``: repetition of documents until sources reach their target shares.
- ``sharding``: stable assignment of documents to shards.
- ``tokens``: token ids in succinct, searchable shard files.
- ``neighbours``: exact nearest binary codes.
"""
