"""A fake database connection that returns synthetic query results."""

from itertools import islice

from tests.build import at, make_subscription

PENDING_COMMANDS = {"near": 5, "far": 70}


class Connection:
    """Fake connection and cursor for a single database. Unrecognized statements return no rows."""

    def __init__(self, database: str):
        self.database = database

    def cursor(self) -> "Connection":
        return self

    def close(self) -> None:
        self.description, self.records = None, iter(())

    def execute(self, statement: str, parameters: tuple) -> None:
        assert statement.count("?") == len(parameters)
        rows = self._answer(statement, parameters)
        self.description = [(name.upper(),) for name in rows[0]] if rows else None
        self.records = (tuple(row.values()) for row in rows)

    def fetchmany(self, size: int) -> list[tuple]:
        return list(islice(self.records, size))

    def _answer(self, statement: str, parameters: tuple) -> list[dict]:
        if "sys.databases" in statement:
            return [{"database_id": 5, "name": self.database}]
        if "helpsubscription" in statement:
            return [
                make_subscription(subscriber=name, unlisted=True)
                for name in PENDING_COMMANDS
            ]
        if "pendingcmds" in statement:
            return [{"pendingcmdcount": PENDING_COMMANDS[parameters[3]]}]
        if "MSrepl_errors" in statement:
            error_times = (
                at(minutes=-5).replace(tzinfo=None),
                at(days=-90).replace(tzinfo=None),
            )
            since = (
                parameters[0] if "[error_time] >= ?" in statement else min(error_times)
            )
            return [
                {"id": 1, "error_time": time} for time in error_times if time >= since
            ]
        return []


def connect(server: dict) -> Connection:
    return Connection(server["settings"]["database"])
