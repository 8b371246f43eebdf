"""Operators that turn a raw text corpus into training data for language models.

* ``quality``            quality scoring from document statistics with monotonic boosted trees.
* ``toxicity``           toxicity scoring from context-weighted fuzzy lexicon matches.
* ``urls``               URL filtering rules and trust propagation over the host link graph.
* ``mixing``             downsampling and upsampling of sources to target weights.
* ``repeats``            duplicate passage detection by induced suffix sorting.
* ``neighbours``         nearest-neighbour vector search by collision counting.
* ``near_duplicates``    near-duplicate document clustering by one-permutation hashing.
* ``token_files``        indexed, dictionary-compressed files of token ids.
* ``packing``            minimum-slack packing of token chunks into sequences.
* ``pseudo_likelihood``  document scoring with a masked window language model.

``queries`` runs each operator on a folder of tables. Nothing else in tapetone imports this package.
"""
