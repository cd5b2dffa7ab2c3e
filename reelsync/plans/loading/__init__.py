"""Load jobs: bulk files, raw documents from external producers, bulk replies and index maintenance."""
