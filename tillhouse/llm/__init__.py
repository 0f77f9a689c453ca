"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow these conventions:

- Null text is treated as empty, and each text is processed in full.
- Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
- Operators read only their documented columns, so other columns can't collide with internal names.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles null and duplicate ids.
"""

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
