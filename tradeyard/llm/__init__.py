"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Unless documented otherwise, an operator returns one output row per input row, with its results as
additional columns. A result overwrites an input column of the same name, null text is treated as
empty, and text is never truncated.
"""

from tradeyard import errors
from tradeyard.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(errors.__name__)
