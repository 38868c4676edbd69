"""vaultspark: a Data Vault and star-schema warehouse built on Spark DataFrames.

Raw, repeatedly delivered records are loaded into hash-keyed hubs, links and
versioned satellites (SCD type 2), and a star schema of dimensions and a fact
is published from them.  Every operator is a function from DataFrames to a
DataFrame, so it can run in a batch job or inside a streaming micro-batch.
"""

__version__ = "0.1.0"
