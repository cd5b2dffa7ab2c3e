"""Text analysis of the catalog: tokens, stems, postings and the tables derived from them."""
