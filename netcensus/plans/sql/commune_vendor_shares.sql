SELECT commune, vendor, networks, networks / sum(networks) OVER (PARTITION BY commune) AS share
FROM area_vendor_counts
WHERE year = 2019 AND level = 'commune'
