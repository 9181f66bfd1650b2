"""Stored models, and which of them is in use."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.scoring import Scorecard, load_scorecard
from riskspark.sources.commits import CommitLog
