"""Tests for input table discovery, schema validation and reading."""

import pytest
from pyspark.sql.functions import col, lit

from ledgermart import jobs, streaming
from ledgermart.sources.inputs import Inputs
from tests.support import SqlReference, assert_matches_reference, to_sorted_tuples


def test_reads_tables_in_mixed_file_formats(spark, tangled, tmp_path):
    inputs = Inputs(spark, tangled)
    reference = SqlReference(tangled)
    for name, file_format in {"nft_transfers": "json", "nft_contracts": "orc"}.items():
        inputs[name].write.save(f"{tmp_path}/{name}.{file_format}", file_format)
    assert_matches_reference(
        jobs.nft_deals(spark, tmp_path), reference.table("nft_deals")
    )
    holders_df = streaming.stream_nft_holders(spark, tmp_path)
    assert_matches_reference(holders_df, reference.table("stream_nft_holders"))


def test_malformed_json_record_fails_read(spark, tmp_path):
    (tmp_path / "chain_transactions.json").write_text('{"tx_id": "one"}')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Inputs.of(spark, tmp_path)["chain_transactions"].collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nft_contracts"):
        jobs.nft_deals(spark, tmp_path)


def test_narrower_types_and_extra_columns_are_accepted(spark, tangled, tmp_path):
    wallets_df = Inputs(spark, tangled)["jetton_wallets"]
    narrower_types = {"state_id": "int", "balance": "decimal(20,0)"}
    narrowed_df = wallets_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in narrower_types.items()}
    )
    narrowed_df.withColumn("note", lit("extra")).write.parquet(
        f"{tmp_path}/jetton_wallets.parquet"
    )
    inputs = Inputs.of(spark, tmp_path)
    inputs.check("jetton_wallets")
    assert to_sorted_tuples(inputs["jetton_wallets"]) == to_sorted_tuples(wallets_df)
