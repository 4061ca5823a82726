-- Each named article with each of its themes, once.
SELECT DISTINCT document_identifier, theme FROM $theme_occurrences WHERE document_identifier <> ''
