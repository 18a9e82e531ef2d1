"""Operators that prepare a text corpus for language model training.

All operators read `doc_id` (an integer) and `text`; some also read `lang` and `source`. Unless documented
otherwise, they handle edge cases as follows:

- Null text is treated as an empty string, and input text is never truncated.
- A null `doc_id` is preserved and sorts last.
- IDs need not be unique. Duplicate input rows produce duplicate output rows.
- Empty input produces an empty result with the usual schema.
- Extra columns never collide with intermediate columns, regardless of name. Operators that report on
  documents drop them, and operators that filter or rewrite documents pass them through unchanged.

Nothing else in the library depends on this package.
"""
