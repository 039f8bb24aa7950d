"""listwise: Spark jobs for weekly ranked lists (history ingest, analyses, book graph).

Jobs over a data folder live in ``listwise.plans``; DataFrame operators in
``listwise.operators``; readers, the entry store and schemas in
``listwise.sources`` and ``listwise.schema``; column rules in
``listwise.functions``; streaming jobs in ``listwise.streaming``.
"""

__version__ = "0.1.0"
