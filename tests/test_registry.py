"""Test registry jobs against a sequential replay of their requests."""

from pisolake.operators import registry
from pisolake.plans import towns
from pisolake.sources import tables
from pisolake.sources.lake import Lake
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import DST_GAP_TIMESTAMP, read_rows


def assert_idempotent_update(spark, job, lake, output, table, existing, inserted):
    """Check the job's output, then check that a rerun leaves the table unchanged.

    The expected rows in `inserted` omit the generated ID and timestamp.
    """
    rows = collect_rows(job(spark, lake, output=output))
    max_existing_id = max(row[0] for row in existing)
    new_rows = [row for row in rows if row[0] > max_existing_id]
    assert_same_rows([row for row in rows if row[0] <= max_existing_id], existing)
    assert_same_rows([(*row[1:-2], row[-1]) for row in new_rows], inserted)
    assert len({row[0] for row in new_rows}) == len(new_rows) > 0
    assert len({row[-2] for row in new_rows} - {None}) == 1

    job(spark, lake, output=output)
    assert_same_rows(Lake(spark, output).read(table), [row[:-1] for row in rows])


def test_upsert_towns(spark, lake, tmp_path):
    names_by_url, rejected = {}, []
    for request in sorted(
        read_rows(lake, tables.TOWN_REQUESTS), key=lambda row: row["seq"]
    ):
        if len(request["nombre"]) > 255 or len(request["url"]) > 500:
            rejected.append((*request.values(), "too_long"))
        else:
            names_by_url[request["url"]] = request["nombre"]
    existing = []
    for town in read_rows(lake, tables.TOWNS):
        outcome = "updated" if town["url"] in names_by_url else "kept"
        existing.append(
            (
                *(
                    town | {"nombre": names_by_url.pop(town["url"], town["nombre"])}
                ).values(),
                outcome,
            )
        )
    inserted = [
        (name, url, "propiedades", "inserted") for url, name in names_by_url.items()
    ]

    assert_idempotent_update(
        spark, towns.upsert_towns, lake, str(tmp_path), tables.TOWNS, existing, inserted
    )
    assert_same_rows(
        Lake(spark, str(tmp_path)).read(tables.REFUSED_TOWN_REQUESTS), rejected
    )


def test_register_discovered_urls(spark, lake, tmp_path):
    known_towns = read_rows(lake, tables.TOWNS)
    discovered_urls = {row["url"] for row in read_rows(lake, tables.DISCOVERED_URLS)}
    valid_urls = {url for url in discovered_urls if url is not None and len(url) <= 500}
    existing = [(*town.values(), False) for town in known_towns]
    inserted = [
        (None, url, "municipios", True)
        for url in valid_urls - {town["url"] for town in known_towns}
    ]

    job = towns.register_discovered_urls
    assert_idempotent_update(
        spark, job, lake, str(tmp_path), tables.TOWNS, existing, inserted
    )
    rejected = [
        (url, "too_long" if url else "missing_value")
        for url in discovered_urls - valid_urls
    ]
    assert_same_rows(Lake(spark, str(tmp_path)).read(tables.REFUSED_URLS), rejected)


def test_activate_towns(spark, lake, tmp_path):
    town_ids = {town["id"] for town in read_rows(lake, tables.TOWNS)}
    activations = read_rows(lake, tables.ACTIVATIONS)
    pairs = {
        (
            row["municipio_id"],
            "propiedades" if row["spider_name"] is None else row["spider_name"],
        )
        for row in read_rows(lake, tables.ACTIVATION_REQUESTS)
    }
    valid_pairs = {
        (town_id, spider)
        for town_id, spider in pairs
        if town_id in town_ids and len(spider) <= 100
    }
    new_pairs = valid_pairs - {
        (row["municipio_id"], row["spider_name"]) for row in activations
    }
    existing = [(*row.values(), False) for row in activations]
    inserted = [(*pair, True) for pair in new_pairs]

    assert_idempotent_update(
        spark,
        towns.activate_towns,
        lake,
        str(tmp_path),
        tables.ACTIVATIONS,
        existing,
        inserted,
    )
    rejected = [
        (*pair, "too_long" if pair[0] in town_ids else "unknown_town")
        for pair in pairs - valid_pairs
    ]
    assert_same_rows(
        Lake(spark, str(tmp_path)).read(tables.REFUSED_ACTIVATIONS), rejected
    )


def test_empty_registry_assigns_ids_from_one_with_given_timestamp(spark, empty_lake):
    urls_df = spark.createDataFrame([("b",), ("a",)], "url string")
    update = registry.register_urls(
        Lake(spark, empty_lake).read(tables.TOWNS), urls_df, now=DST_GAP_TIMESTAMP
    )
    expected = [(1, "a", DST_GAP_TIMESTAMP), (2, "b", DST_GAP_TIMESTAMP)]
    assert_same_rows(update.table.select("id", "url", "created_at"), expected)


def test_delete_towns_cascades_to_activations(spark, awkward_lake, tmp_path):
    ids_path = str(tmp_path / "ids")
    output = str(tmp_path / "lake")
    spark.createDataFrame([(1,), (1,), (999,), (None,)], "id bigint").write.parquet(
        ids_path
    )
    for _ in range(2):
        towns.delete_towns(spark, awkward_lake, ids_path=ids_path, output=output)
    for table, column in ((tables.TOWNS, "id"), (tables.ACTIVATIONS, "municipio_id")):
        expected = [
            tuple(row.values())
            for row in read_rows(awkward_lake, table)
            if row[column] != 1
        ]
        assert_same_rows(Lake(spark, output).read(table), expected)
