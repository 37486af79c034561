"""DuckDB reference queries for `plans.inventory`."""

FILE_SIZE_STATS = """
    SELECT table_name, min(mb) AS min_mb, max(mb) AS max_mb, avg(mb) AS avg_mb, count(*) AS file_count
    FROM (SELECT table_name, file_size_in_bytes / 1048576 AS mb FROM table_files WHERE removed_commit_id IS NULL)
    GROUP BY table_name
"""

TABLE_HISTORY = """
    WITH added AS (
        SELECT added_commit_id AS commit_id, count(*) AS files,
            sum(record_count)::BIGINT AS records, sum(file_size_in_bytes)::BIGINT AS bytes
        FROM table_files GROUP BY 1
    ), removed AS (
        SELECT removed_commit_id AS commit_id, count(*) AS files, sum(record_count)::BIGINT AS records
        FROM table_files GROUP BY 1
    )
    SELECT table_name, table_version, committed_at, operation, commit_note,
        coalesce(added.files, 0) AS files_added, coalesce(added.records, 0) AS rows_added,
        coalesce(added.bytes, 0) AS bytes_added,
        coalesce(removed.files, 0) AS files_removed, coalesce(removed.records, 0) AS rows_removed,
        sum(rows_added - rows_removed) OVER (PARTITION BY table_name ORDER BY table_version)::BIGINT AS total_rows
    FROM table_commits LEFT JOIN added USING (commit_id) LEFT JOIN removed USING (commit_id)
"""

COMPACTION_CANDIDATES = """
    SELECT table_name, hour_id, count(*) AS small_files, sum(file_size_in_bytes)::BIGINT AS small_bytes,
        sum(record_count)::BIGINT AS small_rows, greatest(1, (small_bytes + 134217727) // 134217728) AS target_files
    FROM table_files
    WHERE removed_commit_id IS NULL AND hour_id < '2024030107' AND file_size_in_bytes < 134217728
    GROUP BY table_name, hour_id HAVING small_files >= 2
"""

EXPIRE_OLD_VERSIONS = """
    WITH commits AS (
        SELECT *, committed_at >= TIMESTAMPTZ '2024-02-29 22:50:00+00'
            OR table_version = max(table_version) OVER (PARTITION BY table_name) AS is_kept
        FROM table_commits
    ), freed AS (
        SELECT f.table_name, count(*) AS files, sum(file_size_in_bytes)::BIGINT AS bytes
        FROM table_files f
        JOIN commits a ON a.commit_id = f.added_commit_id AND a.table_name = f.table_name
        JOIN commits r ON r.commit_id = f.removed_commit_id AND r.table_name = f.table_name
        WHERE NOT EXISTS (
            SELECT 1 FROM commits k
            WHERE k.is_kept AND k.table_name = f.table_name
                AND k.table_version >= a.table_version AND k.table_version < r.table_version
        )
        GROUP BY 1
    )
    SELECT table_name, count(*) FILTER (NOT is_kept) AS versions_expired, count(*) FILTER (is_kept) AS versions_kept,
        min(table_version) FILTER (is_kept) AS oldest_kept_version,
        coalesce(max(files), 0) AS files_freed, coalesce(max(bytes), 0) AS bytes_freed
    FROM commits LEFT JOIN freed USING (table_name) GROUP BY table_name
"""
