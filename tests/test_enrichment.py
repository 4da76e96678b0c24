"""Tests for enrichment runs: interruption, resumption, eviction and lookup service calls."""

import io
import time
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import Mock
from urllib.response import addinfourl

import pytest

from reelforge.plans import store as store_jobs
from reelforge.plans.dumps import catalog_from_files
from reelforge.plans.enrichment import (
    RunSettings,
    enrich,
    enrich_first_run,
    enrich_incremental,
    enrich_named_keys,
    enrich_refetch,
    enrich_retry_misses,
)
from reelforge.plans.fetching import (
    LiveResponseFetcher,
    live_lookup_fetch,
    resolve_pending,
)
from reelforge.plans.replies import (
    get_live_responses_table,
    normalize_lookup,
    read_responses,
)
from reelforge.plans.serving import catalog_enriched
from reelforge.plans.store import STORE_COLUMNS, EvictionPolicy, MetadataStore
from reelforge.plans.worklist import Candidates, fetch_worklist
from reelforge.sources.service import (
    CREDENTIAL_ENV_VAR,
    URL_ENV_VAR,
    CredentialError,
    HttpLookup,
)
from reelforge.sources.values import create_small_df
from tests.samples import make_landed_rows, movie, make_response_body
from tests.support import assert_rows_equal, collect_sorted_rows, write_tables

KEYS = [f"t{i}" for i in range(1, 10)]
RELEASED = date(2000, 1, 1)
FETCHED = datetime(2024, 1, 30)
TODAY = date(2024, 2, 1)
SETTINGS = RunSettings(
    TODAY, limit=None, batch_size=2, eviction=EvictionPolicy(date(2024, 1, 10))
)

# Dummy URL and credential; the tests make no network requests.
URL = "https://lookup.invalid"
CREDENTIAL = "made-up-credential"


@pytest.fixture
def folder(tmp_path) -> str:
    """Write nine titles with descending vote counts. The t7 lookup fails and t8 is a miss."""
    store_rows = [
        ("t1", RELEASED, 20),
        ("t2", RELEASED, 5),
        ("t2", RELEASED, 25),
        ("t3", None, 20),
    ]
    store_rows += [("t4", RELEASED, 10), ("t5", RELEASED, None)]
    bodies = {key: make_response_body([{"overview": key}]) for key in KEYS} | {
        "t7": "{",
        "t8": "{}",
    }
    return write_tables(
        tmp_path / "data",
        title_basics=map(movie, KEYS),
        title_ratings=[(key, 7.0, 100 - i) for i, key in enumerate(KEYS)],
        enrich_store=[
            (
                seq,
                key,
                None,
                release_date,
                None,
                None,
                "old",
                None,
                day and date(2024, 1, day),
            )
            for seq, (key, release_date, day) in enumerate(store_rows)
        ],
        lookup_responses=[
            (i, key, FETCHED, 200, bodies[key]) for i, key in enumerate(KEYS)
        ],
    )


@pytest.fixture
def store(workspace, folder) -> MetadataStore:
    return MetadataStore(workspace, folder)


@pytest.fixture
def replies(spark, folder):
    return read_responses(spark, folder)


def make_candidates(spark, keys) -> Candidates:
    return Candidates(
        create_small_df(spark, enumerate(keys), "seq int, tconst string"), ["seq"]
    )


def collect_overviews(df) -> list[tuple]:
    return collect_sorted_rows(df.select("tconst", "overview"))


EXPECTED_OVERVIEWS = [
    ("t1", "old"),
    ("t2", "t2"),
    ("t3", "old"),
    ("t4", "t4"),
    ("t5", "t5"),
    ("t6", "t6"),
]
EXPECTED_OVERVIEWS += [("t8", None), ("t9", "t9")]


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_store_contents_are_independent_of_batch_size(
    spark, store, replies, batch_size
):
    report = enrich(
        store,
        make_candidates(spark, KEYS),
        replies,
        replace(SETTINGS, batch_size=batch_size),
    )
    assert (
        collect_overviews(store.table.read())
        == collect_overviews(report.rows)
        == EXPECTED_OVERVIEWS
    )
    assert (report.n_kept, report.n_to_fetch, report.n_added) == (2, 7, 6)
    assert report.n_batches == len(store.table.folders()) == -(-7 // batch_size)
    assert_rows_equal(report.failed_keys.select("tconst"), [("t7",)])


def test_evicted_rows_are_removed_even_if_limit_prevents_refetch(spark, store, replies):
    candidates = make_candidates(spark, ["t6", "t1", "t2", "t6", "t3", "t4"])
    report = enrich(store, candidates, replies, replace(SETTINGS, limit=2))
    assert collect_overviews(report.rows) == [
        ("t1", "old"),
        ("t2", "t2"),
        ("t3", "old"),
        ("t6", "t6"),
    ]


@pytest.mark.parametrize(("keys", "limit"), [(["t1"], None), (KEYS, 0)])
def test_store_is_unchanged_when_nothing_to_fetch(spark, store, replies, keys, limit):
    store.table.replace(store.read())
    folders_before = store.table.folders()
    report = enrich(
        store, make_candidates(spark, keys), replies, replace(SETTINGS, limit=limit)
    )
    assert (store.table.folders(), store.read().count()) == (folders_before, 6)
    assert collect_overviews(report.rows) == [("t1", "old"), ("t3", "old")]


def test_interrupted_run_keeps_committed_batch_and_resumes_with_remaining_keys(
    spark, workspace, store, replies
):
    with pytest.raises(KeyboardInterrupt):
        enrich(
            store,
            make_candidates(spark, KEYS),
            Mock(side_effect=[replies, KeyboardInterrupt]),
            SETTINGS,
        )
    reopened = MetadataStore(workspace)
    assert collect_overviews(reopened.read()) == EXPECTED_OVERVIEWS[:4]

    service = Mock(return_value=replies)
    assert (
        collect_overviews(
            enrich(reopened, make_candidates(spark, KEYS), service, SETTINGS).rows
        )
        == EXPECTED_OVERVIEWS
    )
    requested_batches = [
        collect_sorted_rows(call.args[0]) for call in service.call_args_list
    ]
    assert requested_batches == [[("t5",), ("t6",)], [("t7",), ("t8",)], [("t9",)]]
    assert reopened.read().select("seq").distinct().count() == len(EXPECTED_OVERVIEWS)


def test_store_is_compacted_after_many_batches(spark, store, replies, monkeypatch):
    monkeypatch.setattr(store_jobs, "MAX_STORE_FOLDERS", 3)
    enrich(store, make_candidates(spark, KEYS[:-1]), replies, SETTINGS)
    report = enrich(store, make_candidates(spark, KEYS), replies, SETTINGS)
    assert (collect_overviews(report.rows), len(store.table.folders())) == (
        EXPECTED_OVERVIEWS,
        1,
    )


def test_store_with_only_misses_has_full_schema(spark, workspace, replies):
    enrich(
        MetadataStore(workspace),
        make_candidates(spark, ["t8", None]),
        replies,
        SETTINGS,
    )
    saved_df = MetadataStore(workspace).read()
    assert_rows_equal(saved_df.select(*STORE_COLUMNS), [("t8", *[None] * 6, TODAY)])


def test_enrich_first_run_is_idempotent(spark, folder, workspace):
    first_run_rows = collect_sorted_rows(
        enrich_first_run(spark, folder, workspace.folder)
    )
    assert_rows_equal(
        enrich_first_run(spark, folder, workspace.folder, date(2024, 3, 1)),
        first_run_rows,
    )
    assert_rows_equal(workspace.table("reports/failed_keys").read(), [("t7", 1)])


def test_invalid_candidates_are_rejected(spark, store, replies):
    with pytest.raises(TypeError):
        enrich(store, None, replies, SETTINGS)
    with pytest.raises(TypeError):
        Candidates(["t1"])
    with pytest.raises(ValueError, match="tconst"):
        Candidates(spark.range(1))


def test_jobs_sharing_a_folder_read_earlier_outputs(spark, folder):
    enrich_incremental(spark, folder, folder, limit=2)
    assert_rows_equal(
        fetch_worklist(spark, folder).select("tconst"), [("t7",), ("t8",), ("t9",)]
    )
    store_jobs.store_repair_type(spark, folder, folder)
    profile_df = store_jobs.store_profile(spark, folder)
    assert_rows_equal(profile_df.select("media_kind", "n_rows"), [("movie", 6)])


@pytest.mark.parametrize(
    "job", [store_jobs.store_repair_type, store_jobs.store_migrate_legacy]
)
def test_store_repair_and_migration_are_idempotent(spark, awkward_dir, workspace, job):
    first_run_rows = collect_sorted_rows(job(spark, awkward_dir, workspace.folder))
    assert_rows_equal(job(spark, awkward_dir, workspace.folder), first_run_rows)


def test_migration_preserves_misses_in_up_to_date_store(spark, folder, workspace):
    enriched_rows = collect_sorted_rows(
        enrich_first_run(spark, folder, workspace.folder)
    )
    migrated_df = store_jobs.store_migrate_legacy(spark, folder, workspace.folder)
    assert_rows_equal(migrated_df.drop("seq"), enriched_rows)
    assert_rows_equal(
        workspace.table("reports/rows_per_date_release").read(), [(None, 8)]
    )


def test_legacy_rows_can_be_migrated_after_enrichment(spark, tmp_path, workspace):
    legacy_row = {
        "seq": 1,
        "tconst": "t0",
        "date_fetched": TODAY,
        "release_date": RELEASED,
    }
    folder = write_tables(
        tmp_path,
        title_basics=[movie("t1")],
        title_ratings=[("t1", 7, 99)],
        enrich_store=[legacy_row],
    )
    enrich_incremental(spark, folder, workspace.folder)
    migrated_df = store_jobs.store_migrate_legacy(spark, folder, workspace.folder)
    assert_rows_equal(
        migrated_df.select("media_kind", "date_release"), [("movie", RELEASED)]
    )


def test_default_eviction_policy_keeps_rows_with_a_fetch_date(store):
    assert [
        key for key, _ in collect_overviews(store.kept(EvictionPolicy.by_age(TODAY)))
    ] == KEYS[:4]


@pytest.fixture
def calls(tmp_path):
    return tmp_path / "calls.txt"


@pytest.fixture
def lookup(calls):
    """Return a fake lookup service that logs each call to a file and times out for t7."""

    def fake_lookup(path: str) -> tuple[int, str]:
        with calls.open("a") as log:
            log.write(f"{path.removeprefix('/3/find/')} ")
        if path.endswith("t7"):
            raise TimeoutError
        return 200, '{"tv_results": [{"overview": "live"}]}'

    return fake_lookup


def test_resolve_pending_calls_service_once_per_key(
    spark, folder, workspace, lookup, calls
):
    for _ in range(2):
        resolved_df = resolve_pending(spark, folder, lookup, workspace.folder)
        expected = [
            (key, f"/3/find/{key}", None if key == "t7" else 200) for key in KEYS[4:]
        ]
        assert_rows_equal(resolved_df.drop("body"), expected)
    assert sorted(calls.read_text().split()) == KEYS[4:]


def test_live_responses_are_persisted_once_and_used_by_enrichment(
    spark, folder, lookup, calls
):
    first_df = live_lookup_fetch(
        spark, folder, folder, limit=3, batch_size=2, lookup=lookup
    )
    assert_rows_equal(
        first_df.select("tconst", "outcome"),
        [("t5", "tv"), ("t6", "tv"), ("t7", "error")],
    )
    second_df = live_lookup_fetch(spark, folder, folder, limit=2, lookup=lookup)
    assert_rows_equal(
        second_df.select("tconst", "outcome"), [("t7", "error"), ("t8", "tv")]
    )
    assert sorted(calls.read_text().split()) == ["t5", "t6", "t7", "t7", "t8"]
    assert (
        normalize_lookup(spark, folder).select("reply_id").distinct().count()
        == len(KEYS) + 5
    )
    added_rows = [("t5", "live"), ("t6", "live"), ("t8", "live"), ("t9", "t9")]
    for output_dir in (None, folder):
        assert (
            collect_overviews(enrich_incremental(spark, folder, output_dir))[4:]
            == added_rows
        )


def test_enrich_accepts_live_response_fetcher(spark, workspace, lookup):
    fetcher = LiveResponseFetcher(workspace, lookup)
    report = enrich(
        MetadataStore(workspace),
        make_candidates(spark, ["t7", None, "t1"]),
        fetcher,
        SETTINGS,
    )
    assert collect_overviews(report.rows) == [("t1", "live")]


def test_live_refetch_requests_evicted_titles(
    spark, folder, lookup, calls, monkeypatch
):
    monkeypatch.setattr(HttpLookup, "from_environment", lambda: lookup)
    refetched_df = enrich_refetch(spark, folder, folder, TODAY, live=True)
    assert collect_overviews(refetched_df) == [("t1", "old")] + [
        (k, "live") for k in KEYS[1:] if k != "t7"
    ]
    assert sorted(calls.read_text().split()) == KEYS[1:]
    assert_rows_equal(
        enrich_refetch(spark, folder, folder, TODAY, live=True),
        collect_sorted_rows(refetched_df),
    )
    assert calls.read_text().split()[len(KEYS) - 1 :] == ["t7"]


def test_live_fetch_is_a_dry_run_without_service_config(
    spark, folder, workspace, monkeypatch
):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    monkeypatch.delenv(CREDENTIAL_ENV_VAR, raising=False)
    requests_df = live_lookup_fetch(spark, folder, workspace.folder)
    assert_rows_equal(
        requests_df, [(key, f"/3/find/{key}", None, "not_sent") for key in KEYS[4:]]
    )
    assert not get_live_responses_table(spark, workspace.folder).exists()


def test_from_environment_requires_both_url_and_credential(monkeypatch):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    monkeypatch.setenv(CREDENTIAL_ENV_VAR, CREDENTIAL)
    with pytest.raises(ValueError, match=URL_ENV_VAR):
        HttpLookup.from_environment()
    monkeypatch.setenv(URL_ENV_VAR, URL)
    assert CREDENTIAL not in repr(HttpLookup.from_environment())


@pytest.mark.parametrize("statuses", [[200], [404], [429, 503, 200], [429, 429, 429]])
def test_http_lookup_retries_only_transient_errors(monkeypatch, statuses):
    def make_response(status: int):
        body = io.BytesIO("é".encode())
        if status >= 400:
            return urllib.error.HTTPError(URL, status, "", {}, body)
        return addinfourl(body, {}, URL, status)

    urlopen = Mock(side_effect=map(make_response, statuses))
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert HttpLookup(URL, CREDENTIAL, retry_waits=(0, 0))("/3/find/t 1") == (
        statuses[-1],
        "é",
    )
    assert urlopen.call_count == len(statuses)
    assert urlopen.call_args.args[0].startswith(
        f"{URL}/3/find/t%201?api_key={CREDENTIAL}&"
    )


def test_http_lookup_retries_timeouts_honours_retry_after_and_raises_on_401(
    monkeypatch,
):
    throttled = urllib.error.HTTPError(URL, 429, "", {"Retry-After": "7"}, io.BytesIO())
    unauthorized = urllib.error.HTTPError(URL, 401, "", {}, io.BytesIO())
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        Mock(side_effect=[TimeoutError, throttled, unauthorized]),
    )
    monkeypatch.setattr("reelforge.sources.service.time", mock_time := Mock(spec=time))
    with pytest.raises(CredentialError):
        HttpLookup(URL, CREDENTIAL, retry_waits=(1, 2, 3))("/3/find/t1")
    assert [call.args for call in mock_time.sleep.call_args_list] == [(1,), (7,)]


def test_duplicate_dump_lines_do_not_fan_out_in_downstream_jobs(spark, tmp_path):
    dumps = {
        "d/basics_2024-01-01.tsv": "header\n" + ("t1\tmovie" + "\t" * 7 + "\n") * 2,
        "d/votes_2024-01-01.tsv": "header\nt1\t5\t60\nt1\t5\t70\n",
    }
    responses = [(1, "t1", FETCHED, 200, "{}")]
    folder = write_tables(
        tmp_path, landed_files=make_landed_rows(dumps), lookup_responses=responses
    )
    assert catalog_from_files(spark, folder, folder).count() == 4
    assert_rows_equal(fetch_worklist(spark, folder), [(1, "t1", 70, 1)])
    for job in (
        enrich_incremental,
        *[store_jobs.store_repair_type] * 2,
        catalog_enriched,
    ):
        assert_rows_equal(job(spark, folder, folder).select("tconst"), [("t1",)])


def test_refetch_evicts_saved_rows_fetched_on_run_date_with_null_release_date(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        title_basics=[movie("t1")],
        title_ratings=[("t1", 7, 99)],
        enrich_store=[{"seq": 1, "tconst": "t9", "date_fetched": TODAY}],
        lookup_responses=[(1, "t1", FETCHED, 200, "{}")],
    )
    store_jobs.store_repair_type(spark, folder, folder)
    assert_rows_equal(
        enrich_refetch(spark, folder, folder, TODAY).select("tconst"), [("t1",)]
    )


def test_migrating_up_to_date_store_to_another_folder_preserves_rows(
    spark, folder, workspace
):
    enriched_rows = collect_sorted_rows(
        enrich_first_run(spark, folder, workspace.folder)
    )
    assert_rows_equal(
        store_jobs.store_migrate_legacy(spark, workspace.folder).drop("seq"),
        enriched_rows,
    )


def test_resolve_pending_rerun_requests_only_new_keys(
    spark, tmp_path, workspace, lookup, calls
):
    for keys in (["t1"], ["t1", "t2", "t3"]):
        votes = [(key, 7, 99) for key in keys]
        folder = write_tables(
            tmp_path / keys[-1], title_basics=map(movie, keys), title_ratings=votes
        )
        resolved_df = resolve_pending(
            spark, folder, lookup, workspace.folder, batch_size=1
        )
        assert_rows_equal(resolved_df.select("tconst"), zip(keys))
    assert calls.read_text().split() == keys


def test_retry_misses_keeps_hits_with_null_release_date_and_respects_limit(
    spark, tmp_path
):
    common_fields = {"date_fetched": date(2024, 1, 5)}
    store_rows = [
        {"seq": seq, "tconst": key, **common_fields} for seq, key in enumerate(KEYS[:3])
    ]
    folder = write_tables(
        tmp_path,
        title_basics=map(movie, KEYS),
        title_ratings=[(key, 7.0, 99) for key in KEYS],
        enrich_store=[store_rows[0] | {"overview": ""}, *store_rows[1:]],
        lookup_responses=[
            (1, "t2", FETCHED, 200, make_response_body([{"overview": "found"}]))
        ],
    )
    assert collect_overviews(enrich_retry_misses(spark, folder, limit=1)) == [
        ("t1", ""),
        ("t2", "found"),
    ]


def test_named_keys_are_persisted_only_when_use_store_is_set(spark, folder, workspace):
    keys = ["t8", "t1", "t6", "t7", "t6", "x"]
    store = MetadataStore(workspace)
    fetched_rows = [
        ("t6", "hit", "t6"),
        ("t7", "failed", None),
        ("t8", "miss", None),
        ("x", "failed", None),
    ]
    for use_store, first_row in (
        (False, ("t1", "hit", "t1")),
        (True, ("t1", "stored", "old")),
    ):
        result_df = enrich_named_keys(
            spark, folder, keys, workspace.folder, use_store=use_store
        )
        assert_rows_equal(
            result_df.select("tconst", "outcome", "overview"),
            [first_row, *fetched_rows],
        )
        assert store.table.exists() == use_store
    assert_rows_equal(store.read().select("tconst"), zip([*KEYS[:6], "t8"]))
