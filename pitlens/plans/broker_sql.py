"""DuckDB reference queries for the broker jobs that do not require decoding."""

from pitlens.plans.common_sql import AS_OF_US, HOUR_US

CONSUMER_POSITIONS = f"""
WITH marked AS (
    SELECT *, coalesce(
        max(msg_offset) FILTER (epoch_us(arrived_at) < {AS_OF_US - 3 * HOUR_US}) OVER part + 1,
        min(msg_offset) OVER part) AS start_offset
    FROM wire_messages WINDOW part AS (PARTITION BY topic, partition_no))
SELECT topic, partition_no, start_offset, max(msg_offset) + 1 AS next_offset,
       count(DISTINCT msg_offset) FILTER (msg_offset >= start_offset) AS messages_read,
       next_offset - start_offset - messages_read AS missing_offsets
FROM marked GROUP BY topic, partition_no, start_offset"""
