"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

The rest of the library does not depend on this package.
"""

from reelforge.operators.tasks import register_module_by_value

register_module_by_value(__name__)
