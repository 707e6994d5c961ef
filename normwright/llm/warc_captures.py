"""Convert web pages into linked WARC records, and join those records back into captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.functions.sql import literal
from normwright.llm.corpus import look_up, sanitize_text
from normwright.llm.warc_files import RECORD_SCHEMA
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_salted
from normwright.sources.scratch import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

COMPANIONS_PER_ROW = 1000

# The second hash distinguishes payloads with crafted SHA-1 collisions.
_PAYLOAD_KEY = ["digest", "checksum"]
_HOST_AND_TARGET = r"^[^/]*//(?:[^/?#@]*@)?([^/?#\s]*)/?([^#\s]*)"


def page_records(
    pages: DataFrame, date: str, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build a request, a response and a metadata record, dated `date`, for each page (`page_id`, `url`, `html`).

    The request and the metadata record, which holds the `page-id`, reference the response through `concurrent_to`.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets the response
    and the others get revisit records that refer to it.

    Null html becomes an empty payload, a null url becomes `about:blank`, and a null id sorts first and is not written.
    Ties on id are broken by record id. Record ids are derived from row content, so duplicate rows produce duplicate
    records. Other columns are ignored. Empty input produces empty output.
    """
    normalized = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(
            F.make_valid_utf8(F.col("url").cast("string")), F.lit("about:blank")
        ).alias("target_uri"),
        sanitize_text("html").cast("binary").alias("html"),
    )
    hashed = with_columns(normalized, digest="sha1(html)", checksum="xxhash64(html)")
    with_seed = with_columns(
        hashed,
        seed=f"md5(concat_ws(' ', {literal(date)}, digest, string(page_id), '', target_uri))",
    )
    revisit_candidates = with_seed.filter(f"length(html) >= {min_revisit_bytes}")
    payload_groups = aggregate_by(
        revisit_candidates,
        _PAYLOAD_KEY,
        pages="count(*)",
        original="max(struct(page_id, seed)).seed",
    )
    with_original = look_up(
        with_seed,
        payload_groups.filter("pages > 1").drop("pages"),
        _PAYLOAD_KEY,
        "left",
        ["seed"],
        wide=True,
    )

    concurrent_to_sql = f"array({_record_id_sql('seed', 0)})"
    host_sql, target_sql = (
        f"regexp_extract(target_uri, {literal(_HOST_AND_TARGET)}, {group})"
        for group in (1, 2)
    )
    request_sql = _record_struct_sql(
        record_type="'request'",
        record_id=_record_id_sql("seed", 1),
        concurrent_to=concurrent_to_sql,
        content_type="'application/http;msgtype=request'",
        http_head=rf"'GET /' || {target_sql} || ' HTTP/1.1\r\nHost: ' || {host_sql}",
    )
    response_sql = _record_struct_sql(
        record_type="if(revisits, 'revisit', 'response')",
        record_id=_record_id_sql("seed", 0),
        refers_to=f"if(revisits, {_record_id_sql('original', 0)}, NULL)",
        profile=f"if(revisits, '{REVISIT_PROFILE}', NULL)",
        stated_digest="'sha1:' || digest",
        content_type="'application/http;msgtype=response'",
        http_head=r"'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ' || length(html)",
        payload="if(revisits, NULL, html)",
    )
    metadata_sql = _record_struct_sql(
        record_type="'metadata'",
        record_id=_record_id_sql("seed", 2),
        concurrent_to=concurrent_to_sql,
        content_type="'application/warc-fields'",
        payload=r"binary('page-id: ' || page_id || '\r\n')",
    )
    transactions = with_columns(
        with_original, revisits="original != seed", date=literal(date)
    )
    return transactions.selectExpr(
        "date",
        "target_uri",
        f"inline(array({request_sql}, {response_sql}, {metadata_sql}))",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one nested row per capture: `capture_id`, `part`, `response`, `requests` and `metadata`.

    `records` requires `record_id`, `record_type` and `concurrent_to`. It is scanned several times, so materialize it
    first. Each record becomes a struct of all its columns, regardless of their names. A companion (request or metadata)
    record is assigned to the response, revisit or resource that references it or that it references, falling back to
    the capture of a companion that it references. Ties go to the smallest id. Records may span multiple archives.

    Orphaned companions get a row with a null response. Records are deduplicated, and those of other types or with a
    null id are dropped. A capture has one row, `part` 0, unless it has more than `COMPANIONS_PER_ROW` companions; these
    are then spread across additional parts with a null response. Empty input produces empty output.
    """
    valid_records = records.filter("record_id IS NOT NULL").selectExpr(
        "record_id", "concurrent_to", "struct(*) AS record"
    )
    captures = valid_records.filter(F.col("record.record_type").isin(*CAPTURE_TYPES))
    companions = valid_records.filter(
        F.col("record.record_type").isin(*COMPANION_TYPES)
    )

    capture_assignments = materialize(_owners(captures, companions))
    part_counts = aggregate_by(
        capture_assignments,
        ["capture_id"],
        parts=f"ceil(count(*) / {COMPANIONS_PER_ROW})",
    ).filter("parts > 1")
    with_part_count = look_up(
        capture_assignments, part_counts, ["capture_id"], "left", ["record_id"]
    )
    part_assignments = with_columns(
        with_part_count, part="int(pmod(xxhash64(record_id), coalesce(parts, 1)))"
    )
    assigned_companions = companions.join(part_assignments, "record_id").select(
        "capture_id", "part", "record"
    )
    return aggregate_by(
        captures.selectExpr("record_id AS capture_id", "0 AS part", "record").union(
            assigned_companions
        ),
        ["capture_id", "part"],
        response=f"max(record) FILTER (WHERE record.record_type IN {CAPTURE_TYPES})",
        requests="sort_array(array_distinct(collect_set(record) FILTER (WHERE record.record_type = 'request')))",
        metadata="sort_array(array_distinct(collect_set(record) FILTER (WHERE record.record_type = 'metadata')))",
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the `response` and `metadata` of the capture a revisit refers to, or null."""
    materialized = materialize(captures)
    is_revisit = "response.record_type <=> 'revisit' AND response.refers_to IS NOT NULL"
    revisits = with_columns(
        materialized.filter(is_revisit), original_id="response.refers_to"
    )
    first_parts = materialized.filter("part = 0 AND response IS NOT NULL")
    originals = first_parts.selectExpr(
        "capture_id AS original_id", "struct(response, metadata) AS original"
    )
    resolved = join_salted(
        revisits, originals, ["original_id"], "left", spread_by=["capture_id"]
    ).drop("original_id")
    return resolved.unionByName(
        materialized.filter(f"NOT ({is_revisit})"), allowMissingColumns=True
    )


def _owners(captures: DataFrame, companions: DataFrame) -> DataFrame:
    """Map each companion to the `capture_id` reachable in the fewest hops (`steps`). Only ids are shuffled."""
    capture_links = captures.selectExpr(
        "explode(concurrent_to) AS record_id", "record_id AS capture_id", "1 AS steps"
    )
    # Fall back to the id that a companion references, unless an existing record gives a closer match.
    fallback_links = companions.selectExpr(
        "record_id", "coalesce(array_min(concurrent_to), record_id)", "5"
    )
    transitive_links = companions.filter("size(concurrent_to) > 0").selectExpr(
        "record_id", "array_min(concurrent_to)", "2"
    )
    capture_lookup = capture_links.union(
        captures.selectExpr("record_id", "record_id", "0")
    ).union(transitive_links)
    nearest_captures = aggregate_by(
        capture_lookup, ["record_id"], lead="min(struct(steps, capture_id))"
    ).toDF("named", "lead")

    companion_links = companions.selectExpr(
        "record_id", "explode(concurrent_to) AS named"
    )
    resolved_links = join_salted(
        companion_links, nearest_captures, ["named"], spread_by=["record_id"]
    )
    candidates = capture_links.union(fallback_links).union(
        resolved_links.selectExpr("record_id", "lead.capture_id", "lead.steps + 1")
    )
    return aggregate_by(
        candidates,
        ["record_id"],
        capture_id="min(struct(steps, capture_id)).capture_id",
    )


def _record_struct_sql(**values: str) -> str:
    """Build SQL for a struct of the record-specific fields. Omitted fields default to null."""
    field_names = (
        name
        for name in RECORD_SCHEMA.names
        if name not in ("date", "target_uri", "other_fields")
    )
    return (
        "struct("
        + ", ".join(f"{values.get(name, 'NULL')} AS {name}" for name in field_names)
        + ")"
    )


def _record_id_sql(seed: str, number: int) -> str:
    """Build SQL for a name-based UUID from a page's hash. The last digit distinguishes records in a transaction."""
    groups = (
        f"substr({seed}, {start}, {length})"
        for start, length in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 11))
    )
    return (
        "concat('<urn:uuid:', {}, '-', {}, '-8', {}, '-8', {}, '-', {}, '{}>')".format(
            *groups, number
        )
    )
