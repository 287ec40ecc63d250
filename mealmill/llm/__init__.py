"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and packing.

The operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* words are delimited by the six ASCII whitespace characters;
* empty input produces an empty result with the usual output schema;
* extra columns may have any name. When they are passed through, result columns overwrite those with the same name.
"""
