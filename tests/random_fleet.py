"""Generate a small synthetic fleet that covers the edge cases the table schemas allow.

Values are drawn from low-cardinality domains, so ties, boundary values, nulls, empty strings and
duplicates all occur often.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import ArrayType, StructField, StructType

from fleetgauge.sources.schemas import POLL_TABLES, get_schema
from tests.build import CPU, at

SERVERS = ["a", "A", "b\\2", 'é,"x"', ""]

# Non-nullable fields, and the unique key of the elements in each array column.
REQUIRED_FIELDS = """
    server collected_at ts received_at path cntr_value wait_type waiting_tasks_count wait_time_ms
    signal_wait_time_ms instance_id run_date run_time run_duration run_status step_id id schedule_id
""".split()
SUBSCRIPTION_KEY = "publisher_db publication subscriber subscriber_db subtype"
LIST_KEYS = {
    "databases": "database_id",
    "jobs": "job_id",
    "job_categories": "category_id",
    "file_stats": "database_id file_id",
    "master_files": "database_id file_id",
    "sessions": "session_id",
    "publications": "publisher_db publication",
    "subscriptions": SUBSCRIPTION_KEY,
    "pending_commands": SUBSCRIPTION_KEY,
    "job_activity": "session_id job_id",
    "replicas": "replica_id",
    "replica_states": "replica_id",
    "db_replica_states": "replica_id group_database_id",
    "processes": "pid",
}

TEXTS = [
    "",
    " ",
    "x",
    "X",
    "a ,b",
    "it's 12 'ü'\n\tthen 3",
    'say "\\N"',
    "😀",
    "\uffee",
]
PATHS = [
    *[CPU, CPU.upper(), CPU.removeprefix("\\\\host")] * 2,
    *[r"\\host\LogicalDisk(D:)\Free Megabytes"] * 2,
    r"\Memory\Avg. Pages/sec",
    r"\\host\cut(",
    "",
]
VALUES_BY_FIELD = {
    "server": SERVERS,
    "subscriber": ["a", "B\\2", "c", ""],
    "replica_server_name": ["A", "b\\2", 'É,"X"', "d"],
    "tags": ["dc:x", "dc:y", "dc:", "product:p", "env:stage", "Env:no", "dc:unknown"],
    "database_id": [1, 2, 3],
    "file_id": [1, 2],
    "category_id": [1, 2, 3],
    "job_id": ["j", "J", "k"],
    "databases.name": ["distribution", "distribution", "appdb", ""],
    "job_categories.name": [
        "REPL-LogReader",
        "REPL-Distribution",
        "REPL-Snapshot",
        "other",
    ],
    "logical_disks.name": ["C:", "c:", "_Total", ""],
    "physical_name": ["D:\\data\\a.mdf", "a.mdf", "", "E:\\"],
    "type_desc": ["ROWS", "LOG"],
    "session_id": [50, 51, 52],
    "command": ["SELECT", "SELECT", "SELECT", "BACKUP DATABASE"],
    "total_elapsed_time": [-1500, 0, 999, 1999, 60_000, 61_000, 900_000],
    "host_name": ["web", "web", "web", "WEB"],
    "login_name": ["app"],
    "publisher_db": ["shop", "copy"],
    "publication": ["p", "p", ""],
    "subscriber_db": ["shop", "copy"],
    "subtype": [0],
    "publication_type": [0, 0, 0, 1],
    "status": [3, 4, 6],
    "monitorranking": [0, 52, 56, 60],
    "replica_id": ["r1", "r2", ""],
    "group_id": ["g"],
    "role_desc": ["PRIMARY", "SECONDARY", ""],
    "availability_mode": [1],
    "failover_mode": [1],
    "session_timeout": [10],
    "backup_priority": [50, 50, 60],
    "pid": range(-1, 8),
    "ppid": range(-1, 9),
    "processes.name": ["engine", "Engine", "helper"],
    "cmdline": ["run --shard 7", "engine\n--x", ""],
    "search_string": ["engine", "helper", "shard [0-9]"],
    "user_name": ["svc", "svc", "root"],
    "device": ["D:\\", "/dev/é", ""],
    "mountpoint": ["/", "/srv/É", "/run"],
    "filesystem": ["ext4", "proc"],
    "options": ["ro", "rw", "errors=remount-ro"],
    "excluded_filesystems": ["proc", "udf", "vfat"],
    "excluded_disks": ["", "Z:\\", "Y:\\"],
    "excluded_disk_re": ["^d:", "^/dev/z"],
    "excluded_mountpoint_re": ["^/run"],
    "pattern": ["^d:", "é"],
    "device_tag_re.tags": ["use:data,speed:fast", "use:data"],
    "path": PATHS,
    "counter_samples.instance_name": [
        "",
        "_Total",
        "D:",
        "d:",
        "Master",
        ' a,"b"\r\n\\ ',
    ],
    "cooked_value": [
        0.0,
        1.5,
        80.0,
        81.0,
        81.5,
        82.0,
        83.0,
        90.0,
        1e6,
        float("nan"),
        float("-inf"),
    ],
    "counter_name": [
        "Transactions/sec",
        "Transactions/sec",
        "Transactions/sec  ",
        "Connections",
    ],
    "instance_name": ["appdb", "appdb", "appdb ", "ALL", ""],
    "wait_type": ["LCK", "lck", "IO", "IO ", "WAITFOR", "😀", "\uffee"],
    "instance_id": [*range(-3, 25), *range(2**22 - 5, 2**22 + 5), 2**40],
    "schedule_id": range(12),
    "every_s": [-1, 0, 45, 300, 3600, 100_000, 2**40],
    "step_id": [0, 0, 1, 2],
    "run_status": [0, 0, 0, 1, 1, 2, 3, 4],
    "run_time": [0, 500, 1000, 55900, 60000, 235959, 60, 240000, -1],
    "run_duration": [-5, 0, 1, 130, 199, 10203, 1200000],
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "int": [-1, 0, 1, 1, 2, 2, 5],
    "bigint": [-1, 0, 0, 19, 29, 1005, 1005, 2**33],
    "double": [0.1, -2.5],
    "boolean": [True, False],
    "binary": [b"", b"\x00\xff"],
    "decimal(25,0)": [Decimal(0), Decimal(10**25 - 1)],
}


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def instant(self) -> datetime:
        choice = self.random.choice
        return at(
            hours=choice([0, 0, 2, 5, 6, 24, 47, 48, 50, 72, 96, 150]),
            minutes=choice([0, 0, 1, 2, 5, 10, 58, 59]),
            microseconds=choice([0, 0, 0, 1, 500_000]),
        )

    def record(self, schema: StructType, parent_name: str, **overrides: object) -> dict:
        return {
            field.name: self._value(field, parent_name) for field in schema
        } | overrides

    def records(
        self, table: str, count: int, key: str = "", **choices: list
    ) -> list[dict]:
        """Generate rows deduplicated on ``key``, add some exact duplicates, and randomize the order."""
        schema = get_schema(table)
        rows = [
            self.record(
                schema,
                table,
                **{
                    name: self.random.choice(domain) for name, domain in choices.items()
                },
            )
            for _ in range(count)
        ]
        rows = _deduplicate(rows, key)
        rows += self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def _value(self, field: StructField, parent_name: str) -> object:
        name, dtype = field.name, field.dataType
        if name not in REQUIRED_FIELDS and self.random.random() < 0.1:
            return None
        if isinstance(dtype, ArrayType):
            length = self.random.choice([0, 2, 4, 8, 8])
            if isinstance(dtype.elementType, StructType):
                elements = [self.record(dtype.elementType, name) for _ in range(length)]
                return _deduplicate(elements, LIST_KEYS.get(name, ""))
            return [
                self._value(StructField(name, dtype.elementType), parent_name)
                for _ in range(length // 2)
            ]
        if dtype.simpleString() == "timestamp":
            return self.instant()
        domain = (
            VALUES_BY_FIELD.get(f"{parent_name}.{name}")
            or VALUES_BY_FIELD.get(name)
            or VALUES_BY_TYPE[dtype.simpleString()]
        )
        return self.random.choice(domain)


def _deduplicate(records: list[dict], key: str) -> list[dict]:
    """Keep the last record for each key. Records with a null key field are all kept."""
    keys = [tuple(record[name] for name in key.split()) for record in records]
    dedup_keys = [
        index if None in key_values or not key else key_values
        for index, key_values in enumerate(keys)
    ]
    return list(dict(zip(dedup_keys, records)).values())


def _make_check_rules(generator: _RecordGenerator) -> list[dict]:
    schema = get_schema("check_rules")
    paths = [
        r"\Processor Information(*)\% Processor Time",
        r"*(d:)\*",
        r"\memory\avg. pages/sec",
        None,
    ]
    overrides = [
        *({"kind": "ignored_wait", "name": name} for name in ("WAITFOR", None)),
        *({"kind": "counter_path", "name": name} for name in paths),
        *[{"kind": "custom_counter"}] * 8,
        *[{"kind": "process", "pid": None}] * 4,
        *[{"kind": "process", "collect_children": True}] * 2,
        *[{"kind": "disk"}] * 4,
    ]
    return [
        generator.record(schema, "check_rules", rule_id=i, **rule)
        for i, rule in enumerate(overrides)
    ]


def generate_fleet(seed: int) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    run_dates = [
        0,
        20240227,
        20240228,
        20240229,
        20240231,
        *[20240328] * 4,
        20240329,
        20240399,
        20991231,
    ]
    samples = generator.records("counter_samples", 2500)
    for sample in samples:
        delay = generator.random.choice([0, 1, 1, 120, 120.000001, 9000, -9000])
        sample["received_at"] = sample["ts"] + timedelta(seconds=delay)
    return {
        "servers": [
            generator.record(get_schema("servers"), "servers", server=s)
            for s in SERVERS[:4]
        ],
        "check_rules": _make_check_rules(generator),
        "counter_samples": samples,
        "perf_counters": generator.records(
            "perf_counters", 800, counter_name=VALUES_BY_FIELD["counter_name"]
        ),
        "wait_stats": generator.records(
            "wait_stats",
            200,
            "server collected_at wait_type",
            collected_at=[generator.instant() for _ in range(8)],
        ),
        "job_history": generator.records(
            "job_history",
            500,
            "server collected_at instance_id",
            job_id=VALUES_BY_FIELD["job_id"],
            run_date=run_dates,
        ),
        "repl_errors": generator.records("repl_errors", 600),
        **{
            table: generator.records(table, 120, "server collected_at")
            for table in POLL_TABLES
        },
        "job_schedules": generator.records(
            "job_schedules", 80, "server schedule_id", job_id=VALUES_BY_FIELD["job_id"]
        ),
    }
