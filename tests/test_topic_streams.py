"""Streams over a topic: small micro-batches read side by side, and payloads parsed once. All records here are made up."""

import json
import os
from datetime import datetime

import pytest
from eventlake.plans import topic
from eventlake.streaming import queries

START = datetime(2025, 5, 1)


def test_rate_anomalies_read_the_topic_once(spark, sf001):
    scored = topic.event_rate_anomalies(spark, sf001)
    assert scored.count() > 0
    assert all("hourly_counts" in file for file in scored.inputFiles())
