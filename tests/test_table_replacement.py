"""Tables stay whole when they are replaced, also after a failure half-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rendezvous import schemas
from rendezvous.functions.geo import gridcode_normalized, gridcode_raw
from rendezvous.operators.components import connected_components
from rendezvous.sources import raw_store


def _rows(spark, schema, days):
    """One made-up encounter at noon of each day."""
    values = {"string": lambda d: f"s-{d}", "double": lambda d: 1.0, "bigint": lambda d: 1, "array<string>": lambda d: ["s"],
              "timestamp": lambda d: dt.datetime.fromisoformat(f"{d}T12:00:00+00:00")}
    return spark.createDataFrame([tuple(values[f.dataType.simpleString()](d) for f in schema.fields) for d in days], schema)


def _days(spark, table):
    return sorted(r[0].isoformat() for r in raw_store.read_table(spark, table).select(F.to_date("start_time")).collect())


def _months(spark, table):
    return sorted(r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


@pytest.fixture
def raw(spark):
    """A raw table with an encounter on three days."""
    table = raw_store.scratch_table(spark, "raw")
    raw_store.append(_rows(spark, schemas.RAW_ENCOUNTERS, ["2024-03-01", "2024-03-02", "2024-04-01"]), table)
    return table


def test_overwriting_the_merged_table_leaves_no_old_month(spark):
    table = raw_store.scratch_table(spark, "merged", schemas.ENCOUNTERS)
    raw_store.overwrite_table(_rows(spark, schemas.ENCOUNTERS, ["2024-03-05", "2024-04-05"]), table)
    raw_store.overwrite_table(_rows(spark, schemas.ENCOUNTERS, ["2024-04-06"]), table)
    assert _days(spark, table) == ["2024-04-06"] and _months(spark, table) == ["month=2024-04-01"]


def test_a_write_that_fails_changes_nothing(spark, raw):
    broken = _rows(spark, schemas.RAW_ENCOUNTERS, ["2024-03-01"] * 50).withColumn("start_lat", F.raise_error(F.lit("executor lost")).cast("double"))
    for write in (lambda: raw_store.overwrite_table(broken, raw), lambda: raw_store.replace_date_range(spark, broken, raw, "2024-03-01", "2024-04-30")):
        with pytest.raises(Exception, match="executor lost"):
            write()
        assert _days(spark, raw) == ["2024-03-01", "2024-03-02", "2024-04-01"]


@pytest.mark.parametrize("done", [0, 1, 2, 3])
def test_a_switch_that_fails_half_way_is_finished_by_the_next_reader(spark, raw, monkeypatch, done):
    """The catalogue fails after some of the steps that follow the decision."""
    finish, ask = raw_store.finish_switch, type(spark).sql

    def torn(spark, name):
        left = [done]

        def few(self, text, *args, **kw):
            if text.startswith("ALTER"):
                left[0] -= 1
                if left[0] < 0:
                    raise OSError("catalogue lost")
            return ask(self, text, *args, **kw)

        if "rendezvous.switch" in raw_store._properties(spark, name):
            monkeypatch.setattr(type(spark), "sql", few)
        return finish(spark, name)

    monkeypatch.setattr(raw_store, "finish_switch", torn)
    with pytest.raises(OSError):
        raw_store.replace_date_range(spark, _rows(spark, schemas.RAW_ENCOUNTERS, ["2024-03-03"] * 2), raw, "2024-03-02", "2024-04-30")
    monkeypatch.undo()
    assert _days(spark, raw) == ["2024-03-01", "2024-03-03", "2024-03-03"]
    assert _months(spark, raw) == ["month=2024-03-01"]
    raw_store.append(_rows(spark, schemas.RAW_ENCOUNTERS, ["2024-04-02"]), raw)
    assert not raw_store.finish_switch(spark, raw)
    assert _days(spark, raw) == ["2024-03-01", "2024-03-03", "2024-03-03", "2024-04-02"]


def test_description_parameters_and_labels_stay_with_the_table(spark, raw):
    raw_store.set_table_metadata(spark, raw, "first", {"a": 1}, {"old": "x"})
    raw_store.set_table_metadata(spark, raw, "it's a \\ table", {"days": ["2024-03-01"]}, {"purpose": "o'clock"})
    found = raw_store.read_table_metadata(spark, raw)
    assert found.pop("recorded_at") and found.pop("version")
    assert found == {"description": "it's a \\ table", "parameters": '{"days": ["2024-03-01"]}', "label.purpose": "o'clock"}
    assert {c.name: c.description for c in spark.catalog.listColumns(raw)}["end_lat"] == "Latitude at the end"


def test_components_of_a_long_chain_a_star_and_a_node_alone(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    links = spark.createDataFrame(chain[::-1] + star + star[:3] + [(5000, 5000), (None, 7)], "src long, dst long")
    found = {r.v: r.label for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(50)}, 5000: 5000}


def test_both_cell_codes_round_alike(spark):
    cells = spark.createDataFrame([(0.125, 0.125), (-0.001, 180.0), (90.0, -0.004), (12.345, -12.345)], "lat double, lon double")
    found = [tuple(r) for r in cells.select(gridcode_raw(F.col("lat"), F.col("lon")), gridcode_normalized(F.col("lat"), F.col("lon"))).collect()]
    assert found[0] == ("lon:+000.13_lat:+000.13",) * 2
    assert found[1][1] == "lon:-180.00_lat:+000.00"
    assert found[2][1] == "lon:+000.00_lat:+089.99"
    assert found[3][0] == found[3][1]
