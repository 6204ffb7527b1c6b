"""Text corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Document operators read ``doc_id`` and ``text`` and ignore other columns, whatever their names. All handle edge cases
the same way (see ``corpus.deduplicate_by_key``): null text is treated as empty, rows with a null ID are dropped,
and rows that share an ID are deduplicated. Empty input gives an empty result. Text is never truncated.
Conversation and embedding operators document their own rules.
"""

from rosterlens.session import register_pickle_by_value

register_pickle_by_value(__name__)
