"""Download the catalog's archives in parallel across the cluster."""

import http.client
import urllib.request
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.model import LISTING_KEY
from transitloom.relational import first_per_group
from transitloom.scratch import materialize
from transitloom.sources.archive_folder import ARCHIVE_NAME, CHUNK_BYTES, ArchiveFolder
from transitloom.sources.tasks import map_partition_rows

OUTCOME_SCHEMA = (
    "resources_id bigint, slug string, destfile string, downloaded boolean, n_bytes bigint, sha256 string, "
    "error string"
)


class DownloadError(Exception):
    """Raised when a download fails or the response is incomplete."""


@dataclass(frozen=True)
class UrlOpener:
    """Download client. URLs come from an external catalog, so local files are not allowed by default."""

    timeout_s: float = 15
    schemes: tuple[str, ...] = ("https", "http", "ftp")

    def download(self, url: str | None) -> Iterator[bytes]:
        """Yield the response in chunks, raising `DownloadError` if the download fails at any point."""
        try:
            if urlsplit(url or "").scheme not in self.schemes:
                raise DownloadError(f"{url}: not an allowed address")
            with urllib.request.urlopen(url, timeout=self.timeout_s) as response:
                yield from iter(lambda: response.read(CHUNK_BYTES), b"")
                if getattr(response, "length", None):
                    raise DownloadError(f"{url}: the response was cut short")
        except (OSError, ValueError, http.client.HTTPException) as error:
            raise DownloadError(f"{url}: {error}") from error


def fetch_archives(
    resources: DataFrame,
    folder: ArchiveFolder,
    source: UrlOpener | DataFrame = UrlOpener(),
    *,
    refetch: bool = False,
    n_tasks: int | None = None,
) -> DataFrame:
    """Download each resource to `<resources_id>/gtfs.zip` and return one outcome row per resource.

    A resource's listings are tried in catalog order, each falling back from its URL to its original URL. The
    first successful response is stored unmodified. Existing archives are kept unless `refetch` is set. If
    every URL fails, the resource's row has `downloaded` set to false and the last `error`.

    `source` is either a `UrlOpener` or a mirror of earlier downloads (`dataset_id`, `url`, `content`) to use
    instead of the network. `n_tasks` is the maximum number of concurrent downloads.
    """
    urls = resources.filter("resources_id IS NOT NULL").selectExpr(
        "resources_id",
        "slug",
        *LISTING_KEY,
        "posexplode(array(resources_url, resources_original_url)) AS (choice, url)",
    )
    candidates_df = first_per_group(
        urls, ["resources_id", "url"], "catalog_pos, resource_pos, choice"
    )
    opener = source if isinstance(source, UrlOpener) else None
    if opener is None:
        mirror_df = first_per_group(
            source.filter("url IS NOT NULL"), ["url"], "dataset_id"
        )
        candidates_df = candidates_df.join(
            mirror_df.selectExpr("url", "content"), "url", "left"
        )

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for resource_id, candidates in groupby(rows, itemgetter("resources_id")):
            first = next(candidates)
            outcome = _fetch_archive(
                str(resource_id), chain([first], candidates), folder, opener, refetch
            )
            yield {"resources_id": resource_id, "slug": first["slug"]} | outcome

    sorted_df = candidates_df.repartition(
        n_tasks or resources.sparkSession.sparkContext.defaultParallelism,
        "resources_id",
    ).sortWithinPartitions("resources_id", *LISTING_KEY, "choice")
    return materialize(map_partition_rows(sorted_df, fetch_partition, OUTCOME_SCHEMA))


def fetched_feeds(outcomes: DataFrame) -> DataFrame:
    """Return the `dataset_id` of every archive that `fetch_archives` downloaded or reused."""
    return outcomes.filter("downloaded").select(
        F.expr("string(resources_id) AS dataset_id")
    )


def _fetch_archive(
    dataset_id: str,
    candidates: Iterable[dict],
    folder: ArchiveFolder,
    opener: UrlOpener | None,
    refetch: bool,
) -> dict:
    success_fields = {"downloaded": True, "destfile": f"{dataset_id}/{ARCHIVE_NAME}"}
    if not refetch and folder.holds(dataset_id):
        return success_fields | folder.describe(dataset_id)
    last_error = None
    for candidate in candidates:
        try:
            return success_fields | folder.store(
                dataset_id, _stream_response(candidate, opener)
            )
        except DownloadError as error:
            last_error = str(error)
    return {"downloaded": False, "error": last_error}


def _stream_response(candidate: dict, opener: UrlOpener | None) -> Iterable[bytes]:
    """Return the response chunks. The first is read eagerly so that a dead URL leaves nothing in the folder."""
    if opener is not None:
        chunks = opener.download(candidate["url"])
        return chain([next(chunks, b"")], chunks)
    if candidate["content"] is None:
        raise DownloadError(f"{candidate['url']}: not in the mirror")
    return [candidate["content"]]
