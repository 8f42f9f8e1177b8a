SELECT
    * EXCLUDE (networks),
    (sum(networks) OVER (PARTITION BY year, level, commune, zone, block))::BIGINT AS area_networks,
    networks / area_networks AS share
FROM area_vendor_counts
