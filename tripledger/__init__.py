"""tripledger: a PySpark batch warehouse for taxi trip records.

Raw trip and zone files are staged, loaded into typed bronze tables, split
into clean trips and a quarantine in silver, and summarised into five gold
marts.  Quality gates run between the layers and every stage attempt leaves
an audit event.  All work is expressed with the DataFrame API so the same
jobs run on a laptop and on a cluster.
"""

__version__ = "0.1.0"
