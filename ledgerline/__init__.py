"""Payment accounting on Spark.

Turns processor transactions, settlement legs, disputes and daily FX rates into
an exact-decimal ledger, monthly finance marts, named metrics and data-quality
reports. Every step is a DataFrame -> DataFrame function built from Spark's own
operators, so Catalyst plans and distributes the whole pipeline.
"""

__version__ = "0.1.0"
