"""The conversation log: chat messages without re-deliveries.

``(conv_id, turn)`` identifies a message and re-deliveries are identical, so a
``dropDuplicates`` on the key (combined map-side) cleans the feed. Order within a
conversation is always ``turn``; arrival order and ``sent_at`` are never used.
Only the roles ``system``, ``user`` and ``assistant`` are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")


def valid_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("role").isin(*ROLES) & F.col("conv_id").isNotNull() & F.col("turn").isNotNull())


def message_log(messages: DataFrame) -> DataFrame:
    """Valid messages, one row per ``(conv_id, turn)``: ``conv_id, turn, role, text, sent_at``."""
    return (valid_messages(messages)
            .select("conv_id", "turn", "role", "text", "sent_at")
            .dropDuplicates(["conv_id", "turn"]))
