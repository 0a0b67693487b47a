SELECT service_name,
       CASE WHEN contains(service_name, 'Power Virtual Server') THEN 'Power Virtual Server'
            WHEN contains(service_name, 'Bare Metal') THEN 'Bare Metal'
            WHEN contains(service_name, 'Storage') OR contains(service_name, 'Object') THEN 'Storage'
            WHEN contains(service_name, 'Direct Link') THEN 'Networking'
            ELSE 'Other' END AS category
FROM (SELECT DISTINCT service_name FROM loaded WHERE service_name IS NOT NULL)
