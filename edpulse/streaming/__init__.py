"""Streaming queries that incrementally update the lake's tables as files arrive.

Lines can arrive months late and none may be dropped, so the queries use neither watermarks nor Spark's state store.
Each micro-batch appends its changes, which are merged on read and compacted separately by ``plans.compaction``. Every
step is idempotent, so replaying a micro-batch after an interruption neither loses nor duplicates rows.
"""
