"""Queries that run the nightly stages on a directory of input tables against an empty warehouse."""

from pyspark.sql import DataFrame, SparkSession

from betaline.plans import tables
from betaline.plans.inputs import InputTables
from betaline.plans.nightly import NightlyRun
from betaline.session import materialize
from betaline.sources.warehouse import Warehouse
