"""Operators that prepare training text for language models.

Each module holds one operator on DataFrames with explicit parameters, and a
function of (spark, snapshot folder) that applies it to its whole table:

- ``vectors``: approximate nearest neighbours by a permutation index
- ``language_model``: log-likelihood of texts under a gated recurrent model
- ``quality``: text quality by an additive model with pairwise interactions
- ``licenses``: licence statements by canonical digest
- ``simhash``: near-duplicate classes by fingerprints and ring filtering
- ``exact_dedup``: exact duplicates through a cuckoo-filter index
- ``pieces``: merge-type piece encoding and decoding
- ``url_rules``: host and path rules on URLs
- ``chat``: one training example per assistant turn
- ``packing``: best-fit packing of token sequences
- ``repeats``: removal of passages that earlier documents hold, by a radix sort of windows
- ``lexical``: ranked lexical search over prefix trees of documents
- ``hard_negatives``: hard negatives along lists shared by clusters of anchors

Nothing outside this package imports it.
"""
