"""Text mining for reviews: topic keywords, common phrases, misspellings and a glossary."""
