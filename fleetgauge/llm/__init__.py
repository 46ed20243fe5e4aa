"""Text corpus preparation for language-model training: filtering, cleaning, scoring and packing.

Document operators read the columns ``doc_id`` and ``text``. Unless documented otherwise:

- a null text is treated as empty, and a null ``doc_id`` is passed through like any other id;
- rows are evaluated independently, so duplicate rows and duplicate ids produce duplicate results;
- an empty input produces an empty result with the usual schema;
- extra columns never affect the result, whatever their names. Reports omit them, and filters and
  cleaners pass them through unchanged.

Nothing else in the library depends on this package.
"""

from fleetgauge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
