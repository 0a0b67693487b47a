"""Text corpus operators: tokenizing, de-duplication, filtering, mixing and search."""
