SELECT aggregate_rating, rating_text, any_value(m_rating_colour) AS m_rating_colour, count(*) AS rows
FROM {{part_listing_classes}} GROUP BY aggregate_rating, rating_text
