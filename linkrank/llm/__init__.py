"""Operators that prepare web text for training language models, as Spark jobs.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole tables.

* ``toxicity``        -- factorization machine over hashed terms
* ``mixing``          -- source, language and topic shares raked to target weights
* ``line_dedup``      -- repeated three-line windows removed after their first occurrence
* ``vector_dedup``    -- cosine links between embeddings from p-stable hash tables
* ``phrase_prints``   -- document fingerprints from locally consistent parsing
* ``simhash``         -- near-duplicate groups of fingerprints from anchor points
* ``host_reputation`` -- URL rules, then empirical-Bayes reputation of hosts
* ``licenses``        -- licence families of paragraphs
* ``byte_bpe``        -- byte-level BPE encoding and decoding
* ``main_text``       -- article text of web pages from style trees per host
"""
