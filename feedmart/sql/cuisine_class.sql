SELECT cuisines, any_value(m_cuisines) AS m_cuisines, count(*) AS rows
FROM {{part_listing_classes}} GROUP BY cuisines
