SELECT
    file_name, f[1] AS record_id, f[2] AS crawl_stamp, f[3] AS collection,
    f[4] AS source_common_name, f[5] AS document_identifier, f[6] AS counts,
    f[7] AS counts_with_offsets, f[8] AS theme_codes, f[9] AS theme_codes_with_offsets,
    f[10] AS locations, f[11] AS locations_with_offsets, f[12] AS persons,
    f[13] AS persons_with_offsets, f[14] AS organizations, f[15] AS organizations_with_offsets,
    f[16] AS tone_figures, f[17] AS dates, f[18] AS word_scores, f[19] AS lead_image,
    f[20] AS related_images, f[21] AS social_images, f[22] AS social_videos,
    f[23] AS quotations, f[24] AS "names", f[25] AS amounts, f[26] AS translation_note,
    f[27] AS extras
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM gkg_lines WHERE raw_line <> '')
