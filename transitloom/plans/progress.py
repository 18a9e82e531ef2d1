"""Track completed steps with marker files so a restarted run can skip them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from transitloom.sources import filesystem


def fingerprint(df: DataFrame) -> str:
    """Return a content hash that is independent of row order and partitioning."""
    row_count, digest = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(38)))"
    ).first()
    return f"{row_count}:{digest}"


class ProgressTracker:
    """Track step completion. A step is up to date if its marker matches the current inputs and its outputs are intact."""

    def __init__(self, spark: SparkSession, folder: str, *, fresh: bool = False):
        self._spark = spark
        self._folder = folder
        self._fresh = fresh

    def ensure(
        self,
        step: str,
        input_hash: str,
        output_paths: Sequence[str],
        run_step: Callable[[], None],
    ) -> None:
        """Run the step unless it is up to date. `output_paths` lists every path it may write."""
        marker_path = f"{self._folder}/{step}"
        if not self._fresh and filesystem.read_text_file(
            self._spark, marker_path
        ) == self._state(input_hash, output_paths):
            return
        filesystem.write_text_file(self._spark, marker_path, "started")
        run_step()
        filesystem.write_text_file(
            self._spark, marker_path, self._state(input_hash, output_paths)
        )

    def _state(self, input_hash: str, output_paths: Sequence[str]) -> str:
        completion_flags = [
            filesystem.is_complete(self._spark, path) for path in output_paths
        ]
        return f"inputs {input_hash}\noutputs {completion_flags}\n"
