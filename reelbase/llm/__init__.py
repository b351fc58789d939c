"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents, vectors or pages:

* ``quality``        - compression and repetition rules that reject poor texts
* ``near_duplicates``- documents whose word shingles overlap, by MinHash forests
* ``passages``       - fuzzy passages that documents share
* ``personal_data``  - e-mail addresses, card numbers and the like, and masking them
* ``mixture``        - repeating or dropping documents until sources meet target weights
* ``byte_pairs``     - byte-level BPE encoding and decoding
* ``licences``       - licence notices found by word-bigram similarity
* ``url_lists``      - blocklists whose entries come and go, applied as of fetch time
* ``top_k``          - exact nearest vectors by inner product
* ``phrases``        - collocations, by counting phrases of all lengths in the same scans
* ``manifests``      - Merkle trees over the records of a dataset, with a proof for each
* ``chats``          - chat records of many layouts, formatted with a loss mask
* ``archives``       - WARC files compressed with a shared dictionary

``queries`` applies them to the tables of a data folder.
"""
