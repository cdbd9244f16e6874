"""tickerflow: market-data loading and analytics as Spark DataFrame jobs.

The package loads stock and crypto prices, futures positioning reports, income
statements and news; computes traders' net positions and joins them to prices;
scores news sentiment with a pluggable scorer and summarises it per symbol; and
publishes results to file, SQL and document stores.

Layout:
    functions/  column expressions (dates, missing values, net positions, scoring)
    operators/  DataFrame -> DataFrame building blocks over long tables
    sources/    table readers, provider-response parsing, extracts and stores
    plans/      end-to-end jobs that read a data folder and return a DataFrame
    streaming/  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
