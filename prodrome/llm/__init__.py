"""Corpus preparation for language-model training: filtering, deduplication, scoring and tokenisation.

The operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and malformed UTF-8 is decoded with replacement characters;
- texts are never truncated;
- every input row produces a result, including duplicates and rows with a null ``doc_id``;
- empty input produces empty output;
- an output column overwrites any input column of the same name.
"""

from prodrome import errors
from prodrome.batches import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(errors.__name__)
