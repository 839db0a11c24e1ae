"""DataFrame-to-DataFrame steps the jobs are built from.

* :mod:`~replyclock.operators.selection` – questions, answers and users cut
  down to what a ranking needs;
* :mod:`~replyclock.operators.pairing` – question-to-answer and
  author-to-user joins;
* :mod:`~replyclock.operators.aggregation` – exact per-author totals and means;
* :mod:`~replyclock.operators.ordering` – rank order, positions, split points;
* :mod:`~replyclock.operators.compare` – user-by-user reconciliation;
* :mod:`~replyclock.operators.quality` – data-quality reports.
"""
