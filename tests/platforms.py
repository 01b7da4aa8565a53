"""A fake search platform for tests that logs every call to a directory."""

import json
import sys
import uuid
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeSearchPlatform:
    """Returns two records per site per day, with clicks set to the day of the month.

    `down` lists (report, account, day) tuples. A request for that report and account
    times out if its date range includes the day.
    """

    folder: Path
    down: tuple = ()

    def __call__(self, extract, page_no):
        start = extract["date_from"]
        end = extract["date_to"]
        page_size = extract["page_size"]
        call = extract | {
            "page_no": page_no,
            "date_from": start.day,
            "date_to": end.day,
        }
        (self.folder / f"{uuid.uuid4().hex}.call").write_text(json.dumps(call))

        days = [start + timedelta(offset) for offset in range((end - start).days + 1)]
        if any(
            (extract["report"], extract["account_id"], day) in self.down for day in days
        ):
            raise TimeoutError("no reply")
        records = [
            {"keys": [str(day), query], "clicks": day.day, "position": 0.25}
            for day in days
            for query in ("acme shop", "shoes")
        ]
        fields = ("keys", *extract["fields"])
        batch = records[page_no * page_size :][:page_size]
        page = [
            {name: record[name] for name in record if name in fields}
            for record in batch
        ]
        return json.dumps({"rows": page}).replace("0.25", "0.250"), len(page)

    def calls(self, *fields):
        """Return the given fields of each logged call, then clear the log."""
        log_files = list(self.folder.glob("*.call"))
        logged_calls = [
            json.loads(path.read_text()) for path in log_files if path.stat().st_size
        ]
        for path in log_files:
            path.write_text("")
        return sorted(tuple(call[name] for name in fields) for call in logged_calls)
