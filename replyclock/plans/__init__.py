"""Whole jobs: the ranking plan and one function per query.

Every query function takes a session and a folder of Parquet tables and
returns a DataFrame; jobs that promise files also write them, under a fresh
folder in the shared checkpoint folder. Reference SQL for a query sits
beside these modules as ``<query>.sql`` (see :mod:`~replyclock.plans.oracle`).

* :mod:`~replyclock.plans.ranking` – the ranking under any rule set and its
  intermediate relations;
* :mod:`~replyclock.plans.rankings`, :mod:`~replyclock.plans.quality`,
  :mod:`~replyclock.plans.dumps`, :mod:`~replyclock.plans.reconciliation` –
  query functions over tables and dumps;
* :mod:`~replyclock.plans.mapreduce_chain` – the four-job form and the
  folder-to-part-files job;
* :mod:`~replyclock.plans.rdd_program` – the single-program form.
"""
