"""Text corpus preparation for language model training.

*Documents* are rows with an integer ``doc_id`` and a ``text``; some operators also read ``source``
and ``lang``. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or duplicated. Reports have one row per input row, so empty input produces an
  empty report.
- Other columns are ignored regardless of name, and pass unchanged through the operators that
  return documents.
"""
