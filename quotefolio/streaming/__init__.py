"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Trades can be backdated by months and stories can arrive days late, and none may be dropped. This
rules out watermarks, without which Spark's state store never evicts a key. The state store is
therefore used only for state with one row per ticker. State that grows over time is stored in
tables partitioned by month, and each micro-batch rewrites only the affected partitions.

Every job produces the same tables regardless of batch boundaries, and replaying a batch after a
restart neither loses nor duplicates rows.
"""
