"""Test harness that feeds a streaming job one file at a time."""

from footfall.sources.access_log import stream_daily_logs
from tests.support.samples import write_log


class Feed:
    """Landing directory and file source for a streaming job that stops between deliveries."""

    def __init__(self, spark, base_dir):
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.source = stream_daily_logs(spark, str(self.landing))
        self.root = str(base_dir / "store")
        self._folder = base_dir

    def deliver(self, job, day, *lines):
        write_log(self.landing / f"log{day}.csv", lines)
        job.catch_up(self.source)

    def repeat_last_batch(self, job):
        """Restart as if the job had stopped after writing a batch but before committing it."""
        last_commit = max(
            self._folder.rglob("commits/[0-9]*"), key=lambda path: int(path.name)
        )
        for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            path.unlink()
        job.catch_up(self.source)
        assert last_commit.exists()
