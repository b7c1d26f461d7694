"""Operators for preparing text corpora to train language models.

Each module holds one operator as DataFrame functions, and a thin job of
``(spark, data_dir) -> DataFrame`` that applies it to a whole table:

* ``line_quality``    document quality from a line-labelling random field
* ``toxicity``        toxicity of texts after undoing leetspeak and spacing
* ``simhash``         near-duplicate groups by fingerprint distance
* ``contamination``   benchmark passages found and cut with an FM-index
* ``piece_codec``     texts to vocabulary pieces and back
* ``token_counts``    vocabulary pieces needed for each text
* ``lattice_model``   log-probability of texts over all segmentations
* ``nearest``         nearest neighbours of embedding vectors
* ``host_trust``      allow or block decisions for web pages
* ``shards``          storage shards of limited size

``texts``, ``pieces`` and ``components`` hold what several of them share.
"""
