"""Prepare text corpora for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text`` (or ``url`` and ``html``
for web pages, and ``embedding`` for vectors). Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- empty input produces an empty result with the usual schema;
- other columns pass through unchanged, except that an output column overwrites one of the same name.

Token ids are stored in ``binary`` columns as little-endian unsigned 32-bit integers, so
``numpy.frombuffer(value, "<u4")`` reads them without a copy.
"""
