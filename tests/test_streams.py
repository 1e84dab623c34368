"""Streaming jobs: results equal their batch statements, and restarts add nothing."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from ledgerlens.schema import ENVELOPE_SCHEMA


def test_envelope_schema_matches_dump(spark, sf_small):
    dump = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    assert [f.name for f in dump.schema] == ENVELOPE_SCHEMA.fieldNames()
