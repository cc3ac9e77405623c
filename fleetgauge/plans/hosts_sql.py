"""DuckDB reference queries for ``plans.hosts``."""

from fleetgauge.plans.common_sql import STATIC_TAGS, entries

_COUNTED_PROCESSES = f"""
WITH RECURSIVE processes AS (FROM {entries("host_polls", "processes")} WHERE pid IS NOT NULL),
found AS (
    SELECT server, collected_at, rule_id, collect_children, p.pid, p.name, [p.pid] AS chain
    FROM processes p JOIN check_rules r
        ON kind = 'process' AND (r.user_name IS NULL OR r.user_name = p.user_name)
        AND CASE WHEN r.pid IS NOT NULL THEN r.pid = p.pid
                 WHEN exact_match IS NOT FALSE THEN list_contains(search_string, p.name)
                 ELSE list_bool_or([regexp_matches(cmdline, text) FOR text IN search_string]) END
    UNION ALL
    SELECT f.server, f.collected_at, rule_id, true, p.pid, p.name, list_append(chain, p.pid)
    FROM found f JOIN processes p
        ON p.server = f.server AND p.collected_at = f.collected_at AND p.ppid = f.pid
    WHERE collect_children AND NOT list_contains(chain, p.pid))
FROM found
"""

PROCESS_DESCENDANTS = f"""
SELECT server, collected_at, rule_id, pid, name AS process_name, min(len(chain) - 1)::INT AS depth
FROM ({_COUNTED_PROCESSES}) WHERE collect_children GROUP BY ALL
"""

PROCESS_CHECKS = f"""
WITH checks AS (
    SELECT *, unnest((SELECT list(rule_id) FROM check_rules WHERE kind = 'process')) AS rule_id
    FROM (SELECT DISTINCT server, collected_at FROM host_polls)),
counts AS (
    SELECT server, collected_at, rule_id, count(DISTINCT pid) AS n
    FROM checks LEFT JOIN ({_COUNTED_PROCESSES}) USING (server, collected_at, rule_id) GROUP BY ALL)
SELECT server, collected_at AS ts, rule_id, name AS rule_name, n AS process_count,
       CASE WHEN n < critical[1] OR n > critical[2] THEN 'CRITICAL'
            WHEN n < warning[1] OR n > warning[2] THEN 'WARNING' ELSE 'OK' END AS status
FROM counts JOIN check_rules USING (rule_id)
"""

PROCESS_INCIDENTS = f"""
WITH graded AS ({PROCESS_CHECKS})
SELECT g.server, g.rule_id, g.rule_name, ok.ts AS recovered_at, min(g.ts) AS started_at,
       count(*) AS polls, count(*) FILTER (g.status = 'CRITICAL') AS critical_polls,
       min(g.process_count) AS fewest_processes, max(g.process_count) AS most_processes
FROM graded g ASOF LEFT JOIN (FROM graded WHERE status = 'OK') ok
    ON ok.server = g.server AND ok.rule_id = g.rule_id AND g.ts < ok.ts
WHERE g.status <> 'OK' GROUP BY ALL
"""

_READ_ONLY = "coalesce(list_contains(options, 'ro'), false)"

_TAGGED_DISKS = f"""
SELECT server, collected_at AS ts, rule_id, if(use_mount, mountpoint, device) AS disk, mountpoint,
       list_sort(list_distinct(flatten([
           tags,
           [if(tag_by_filesystem, 'filesystem:' || filesystem, NULL)],
           flatten([string_split(t.tags, ',') FOR t IN device_tag_re
                    IF regexp_matches(if(use_mount, mountpoint, device), t.pattern, 'i')])
       ]))) AS tags,
       {_READ_ONLY} AS read_only
FROM {entries("host_polls", "disks")}
JOIN check_rules ON kind = 'disk' AND (is_physical OR all_partitions)
WHERE (list_contains(excluded_filesystems, filesystem) OR list_contains(excluded_disks, device)
       OR regexp_matches(device, excluded_disk_re)
       OR regexp_matches(mountpoint, excluded_mountpoint_re)) IS NOT TRUE
"""

DISK_CHECKS = f"SELECT * REPLACE (coalesce(array_to_string(tags, ','), '') AS tags) FROM ({_TAGGED_DISKS})"

DELIVERED_HOST_CHECKS = f"""
WITH processes AS (
    SELECT p.*, flatten([tags, ['process_name:' || rule_name]]) AS own
    FROM ({PROCESS_CHECKS}) p JOIN check_rules USING (rule_id)),
checks AS (
    SELECT server, ts, 'system.processes.number' AS metric, process_count AS value, own FROM processes
    UNION ALL SELECT server, ts, 'process.up',
        CASE status WHEN 'OK' THEN 0 WHEN 'WARNING' THEN 1 ELSE 2 END, own FROM processes
    UNION ALL SELECT server, ts, 'disk.read_write', if(read_only, 2, 0), flatten([tags, ['device:' || disk]])
    FROM ({_TAGGED_DISKS}))
SELECT server AS host, metric, floor(epoch(ts))::BIGINT AS epoch_s, value::DOUBLE AS value,
       array_to_string(list_sort(list_distinct(flatten([own, {STATIC_TAGS}]))), ',') AS tags
FROM checks LEFT JOIN servers USING (server)
"""

READ_ONLY_DISKS = f"""
SELECT server, mountpoint, count(DISTINCT collected_at) AS polls,
       count(DISTINCT collected_at) FILTER ({_READ_ONLY}) AS read_only_polls,
       min(collected_at) FILTER ({_READ_ONLY}) AS first_read_only,
       max(collected_at) FILTER ({_READ_ONLY}) AS last_read_only,
       last_read_only = max(collected_at) AS still_read_only
FROM {entries("host_polls", "disks")} WHERE mountpoint IS NOT NULL
GROUP BY server, mountpoint HAVING read_only_polls > 0
"""
