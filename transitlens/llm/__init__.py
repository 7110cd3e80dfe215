"""Preparing large text collections for training language models.

Each module holds one operator with a general interface on DataFrames, and a
``run_<name>(spark, source_dir)`` job that applies it to a whole table:

=================  ==========================================================
``credentials``    credentials in texts, linked from parts that stand together
``licenses``       licence notices, by a trained paragraph classifier
``language``       the language of each word and text, by a conditional random field
``ngrams``         log-probabilities of texts under an n-gram model in a compact trie
``packing``        documents packed into training sequences of equal cost
``simhash``        near-duplicate documents by fingerprints of few differing bits
``lines``          passages that a later document repeats from an earlier one
``wordpieces``     word-piece ids of texts, and texts of ids
``caps``           near-duplicate vectors by spherical-cap filters
``quality``        quality rules whose thresholds follow each language and source
``shards``         documents dealt into even shards that keep linked ones together
``filters``        what a chain of filters removes in every order
``conversations``  the trie of conversations that begin alike
=================  ==========================================================

Documents are rows with ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``. Words are runs of characters other than ASCII white space.
"""
