-- The sequences that the sequence model can learn from.
SELECT * FROM {{sequence_dataset}} WHERE list_count(flatten(seq)) = 28 AND target_capacity IS NOT NULL
