"""Shareable copies name nobody, keep every row, and can only be made again with the secret."""

import hashlib
import hmac
import os

import pyarrow.dataset as ds
import pytest

from parcelscope.operators import sharing
from parcelscope.plans import jobs
from parcelscope.sources.schema import SCHEMAS
from parcelscope.sources.tables import load_tables

from .conftest import data_root

# Made up for the test; long enough to be hashed before use.
SECRET = "made-up secret of the tests " * 4


def test_tokens_are_keyed_hashes(spark):
    for secret in (SECRET, "short"):
        token = sharing.tokens(spark, secret)
        df = spark.createDataFrame([("Ikeja Hub",), ("ikeja hub ",), ("",), (None,)], "name string")
        found = df.select("name", token("site", df.name).alias("token"))
        for name, value in found.collect():
            wanted = None if name is None else hmac.new(secret.encode(), f"site:{name}".encode(), hashlib.sha256).hexdigest()[:32]
            assert value == wanted
        plan = found._jdf.queryExecution().toString()
        assert secret not in plan
        assert not any(pad.hex()[:32].upper() in plan.upper() for pad in sharing._key_pads(secret))
    with pytest.raises(ValueError):
        sharing.tokens(spark, "")


def test_copies_keep_rows_and_hide_names(spark, tmp_path):
    location = os.path.join(data_root(), "odd")
    jobs.shareable_copy(spark, location, SECRET, str(tmp_path / "a"))
    source, copy = load_tables(spark, location).by_table_name(), load_tables(spark, str(tmp_path / "a")).by_table_name()
    readable = {"D2", "OPAY", "FAIRMONEY", "KUDA", "CARBON", "OPAY AGENT"}

    def wanted(column, value):
        if column not in sharing.NAMES or value is None or value in readable:
            return value
        kind = sharing.NAMES[column]
        token = hmac.new(SECRET.encode(), f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()[:32]
        ending = next((e for e in ("ES", "E") if value.endswith(e)), "") if kind == "waybill" else ""
        return token + ending

    for table in SCHEMAS:
        written = next(ds.dataset(str(tmp_path / "a" / f"{table}.parquet")).get_fragments()).metadata
        assert written.row_group(0).column(0).compression == "ZSTD"  # Snappy leaves tokens at full length
        columns = source[table].columns
        rows = [tuple(map(wanted, columns, row)) for row in source[table].collect()]
        assert sorted(map(repr, rows)) == sorted(repr(tuple(row)) for row in copy[table].collect())


def test_a_folder_with_tables_is_left_alone(spark, tmp_path):
    location = os.path.join(data_root(), "odd")
    jobs.shareable_copy(spark, location, SECRET, str(tmp_path / "a"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs.shareable_copy(spark, location, "another made-up secret", str(tmp_path / "a"))
