"""Readers for the cleaned inputs shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from atalaya.operators.cleaning import clean_incidents
from atalaya.sources.tables import API_RECORDS, INCIDENTS

# Grouping keys for the regional time series.
DEPARTMENT_KEYS = ("departamento",)
MUNICIPALITY_KEYS = ("cod_muni",)


def read_file_incidents(
    spark: SparkSession, data_dir: str, fill_class: bool = True
) -> DataFrame:
    """Read and clean the incident file, dropping rows without a date."""
    return clean_incidents(INCIDENTS.read(spark, data_dir), fill_class=fill_class)


def read_api_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the API records, dropping rows without a parseable date."""
    return clean_incidents(API_RECORDS.read(spark, data_dir))
