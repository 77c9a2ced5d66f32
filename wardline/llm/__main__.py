"""``python -m wardline.llm`` runs one corpus job."""

import sys

from wardline.cli import main
from wardline.llm import jobs

sys.exit(
    main(
        modules=[jobs],
        program="wardline.llm",
        about="Preparing a text corpus for language-model training.",
    )
)
