"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

The statements run over views named like the tables and are used by the tests to check the
Spark jobs on small tables; they are written for clarity, not speed. Shared building blocks
are ``WITH`` clauses that the job statements extend.
"""

from __future__ import annotations

from easel.operators.products import DEFAULT_VENDOR

LABEL_LIST = "['TITLE', 'SIZE', 'MEDIUM', 'HAND PAINTED', 'CONDITION']"

# Sheet rows classified: extents, missing labels, rejection reasons, slug, handle and position.
LOT_CLASSES_CTE = r"""
ext AS (
  SELECT sheet,
         coalesce(max(CASE WHEN lot_title <> '' THEN row_no END), 0) AS l_row,
         coalesce(max(CASE WHEN lot_description <> '' THEN row_no END), 0) AS d_row
  FROM lot_rows GROUP BY sheet),
cls AS (
  SELECT r.*, e.l_row, e.d_row,
         list_filter(""" + LABEL_LIST + r""", lambda x: strpos(coalesce(r.lot_description, ''), x) = 0) AS missing,
         (coalesce(r.lot_number, '') <> '' OR coalesce(r.lot_title, '') <> '' OR coalesce(r.lot_description, '') <> ''
          OR coalesce(r.reserve, '') <> '' OR coalesce(r.genres, '') <> '') AS any_filled
  FROM lot_rows r JOIN ext e USING (sheet)),
rej AS (
  SELECT sheet, row_no,
         CASE WHEN row_no <= least(l_row, d_row) AND len(missing) > 0 THEN array_to_string(missing, ',')
              WHEN row_no > l_row AND any_filled THEN 'PAST_LAST_TITLE' END AS reasons
  FROM cls),
titled AS (
  SELECT c.*, array_to_string(regexp_extract_all(lower(coalesce(c.lot_title, '')), '[\p{L}\p{N}_]+'), '-') AS slug
  FROM cls c WHERE c.row_no <= c.l_row),
handles AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.sheet, t.slug ORDER BY t.row_no) AS slug_no
  FROM titled t),
tag_map AS (
  SELECT coalesce(genre, '') AS genre, arg_max(coalesce(tags, ''), row_no) AS tags FROM tag_rows GROUP BY 1),
products AS (
  SELECT h.sheet, h.row_no,
         CASE WHEN h.slug_no = 1 THEN h.slug ELSE h.slug || '(' || h.slug_no || ')' END AS handle,
         h.slug,
         coalesce(h.lot_number, '') AS number, coalesce(h.lot_title, '') AS title,
         CASE WHEN h.row_no <= h.d_row THEN
           '<p>*** ABOUT THIS PAINTING ***<br> * ' || regexp_extract(h.lot_description, 'TITLE[^\n]*')
           || '<br> * ' || regexp_extract(h.lot_description, 'SIZE[^\n]*')
           || '<br> * ' || regexp_extract(h.lot_description, 'MEDIUM[^\n]*')
           || '<br> * ' || regexp_extract(h.lot_description, 'HAND PAINTED[^\n]*')
           || '<br> * ' || regexp_extract(h.lot_description, 'CONDITION[^\n]*') || '</p>'
         ELSE '' END AS body,
         coalesce(h.genres, '') AS type, coalesce(tm.tags, '') AS tags, coalesce(h.reserve, '') AS price,
         CASE WHEN h.row_no <= h.d_row THEN CAST(h.row_no - 1 AS VARCHAR) ELSE '' END AS ordinal,
         '""" + DEFAULT_VENDOR + r"""' AS vendor
  FROM handles h LEFT JOIN tag_map tm ON coalesce(h.genres, '') = tm.genre
  WHERE NOT (h.row_no <= least(h.l_row, h.d_row) AND len(h.missing) > 0))
"""

# Distinct nodes, the top-level root names, and every file below each chosen root.
LISTING_CTE = r"""
nodes AS (SELECT DISTINCT * FROM folder_nodes),
top_ids AS (SELECT id FROM nodes WHERE parent_id IS NULL AND name = 'Paintings' AND is_folder),
top_names AS (SELECT DISTINCT name FROM nodes WHERE is_folder AND parent_id IN (SELECT id FROM top_ids)),
chosen AS (SELECT name, max(id) AS id FROM nodes WHERE is_folder AND name IN (SELECT name FROM top_names) GROUP BY name),
walk(root_name, root_id, id, name, depth) AS (
  SELECT name, id, id, name, 0 FROM chosen
  UNION ALL
  SELECT w.root_name, w.root_id, c.id, c.name, w.depth + 1
  FROM walk w JOIN nodes c ON c.parent_id = w.id WHERE c.is_folder AND c.id <> w.root_id),
listing AS (
  SELECT w.root_name AS rootfolder, w.name AS foldername, w.id AS folderid, f.name AS filename, f.id AS fileid
  FROM walk w JOIN nodes f ON f.parent_id = w.id WHERE NOT f.is_folder AND w.depth >= 1)
"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(c.strip() for c in ctes) + "\n"


PRODUCT_FRAME = _with(LOT_CLASSES_CTE) + (
    "SELECT sheet, row_no, handle, number, title, body, type, tags, price, ordinal, vendor FROM products"
)
UNIQUE_HANDLES = _with(LOT_CLASSES_CTE) + (
    "SELECT sheet, row_no, slug, CASE WHEN slug_no = 1 THEN slug ELSE slug || '(' || slug_no || ')' END AS handle "
    "FROM handles"
)
REJECTED_LOTS = _with(LOT_CLASSES_CTE) + "SELECT sheet, row_no, reasons FROM rej WHERE reasons IS NOT NULL"
SHEET_CATALOG = (
    "SELECT sheet, count(*) AS rows, count(*) FILTER (WHERE lot_title <> '') AS titled FROM lot_rows GROUP BY sheet"
)
DESCRIPTION_FIELDS = r"""
SELECT sheet, row_no,
  CASE WHEN strpos(lot_description, 'TITLE') > 0 THEN regexp_extract(lot_description, 'TITLE[^\n]*') END AS title_field,
  CASE WHEN strpos(lot_description, 'SIZE') > 0 THEN regexp_extract(lot_description, 'SIZE[^\n]*') END AS size_field,
  CASE WHEN strpos(lot_description, 'MEDIUM') > 0 THEN regexp_extract(lot_description, 'MEDIUM[^\n]*') END AS medium_field,
  CASE WHEN strpos(lot_description, 'HAND PAINTED') > 0 THEN regexp_extract(lot_description, 'HAND PAINTED[^\n]*') END
    AS hand_painted_field,
  CASE WHEN strpos(lot_description, 'CONDITION') > 0 THEN regexp_extract(lot_description, 'CONDITION[^\n]*') END
    AS condition_field
FROM lot_rows WHERE lot_description IS NOT NULL
"""
TAG_LOOKUP = "SELECT coalesce(genre, '') AS genre, arg_max(coalesce(tags, ''), row_no) AS tags FROM tag_rows GROUP BY 1"
TAG_CONFLICTS = """
SELECT coalesce(genre, '') AS genre, count(*) AS rows, count(DISTINCT coalesce(tags, '')) AS variants,
       arg_max(coalesce(tags, ''), row_no) AS winner
FROM tag_rows GROUP BY 1 HAVING count(DISTINCT coalesce(tags, '')) >= 2
"""
UNTAGGED_GENRES = _with(LOT_CLASSES_CTE) + (
    "SELECT type, count(*) AS products, count(DISTINCT sheet) AS sheets FROM products WHERE tags = '' GROUP BY type"
)
DUPLICATE_LOT_NUMBERS = """
SELECT sheet, lot_number, count(*) AS rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM lot_rows WHERE lot_number <> '' GROUP BY sheet, lot_number HAVING count(*) >= 2
"""
HANDLE_COLLISIONS = _with(LOT_CLASSES_CTE) + """
SELECT handle, count(DISTINCT sheet) AS sheets, min(sheet) AS first_sheet, max(sheet) AS last_sheet
FROM products GROUP BY handle HAVING count(DISTINCT sheet) >= 2
"""
FREQUENT_TITLES = _with(LOT_CLASSES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY products DESC, slug) AS INTEGER) AS rank, slug, products, sheets
FROM (SELECT slug, count(*) AS products, count(DISTINCT sheet) AS sheets FROM products GROUP BY slug)
QUALIFY rank <= 10
"""
EXPORT_PREVIEW = _with(LOT_CLASSES_CTE) + """
SELECT sheet, CAST(rank AS INTEGER) AS rank, row_no, handle, title, price
FROM (SELECT *, row_number() OVER (PARTITION BY sheet ORDER BY row_no) AS rank FROM products) WHERE rank <= 4
"""
STOCK_BY_GENRE = _with(LOT_CLASSES_CTE, LISTING_CTE) + """
SELECT p.sheet, p.type, count(*) AS products, count(*) FILTER (WHERE p.price <> '') AS priced,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM listing l WHERE l.rootfolder = p.sheet AND l.foldername = p.number))
         AS photographed
FROM products p GROUP BY p.sheet, p.type
"""
IMAGE_LISTING = _with(LISTING_CTE) + "SELECT * FROM listing"
IMAGE_FOLDERS = _with(LISTING_CTE) + (
    "SELECT rootfolder, foldername, count(*) AS files FROM listing GROUP BY rootfolder, foldername"
)
IMAGE_MANIFEST = _with(LISTING_CTE) + r"""
, paths AS (
  SELECT rootfolder, foldername, list(rootfolder || '/' || foldername || '/' || filename ORDER BY filename, fileid) AS ps
  FROM listing GROUP BY rootfolder, foldername)
SELECT rootfolder, foldername, regexp_extract(ps[1], '^.+/') AS folder,
       array_to_string(list_transform(ps, lambda p: substr(p, length(regexp_extract(ps[1], '^.+/')) + 1)), ';') AS srcs
FROM paths
"""
IMAGE_BYTES = _with(LISTING_CTE) + """
SELECT l.fileid, l.rootfolder, l.foldername, l.filename, c.content, CAST(octet_length(c.content) AS BIGINT) AS length
FROM listing l LEFT JOIN file_contents c USING (fileid)
"""
UNREADABLE_IMAGES = _with(LISTING_CTE) + """
SELECT l.fileid, l.rootfolder, l.foldername, l.filename,
       CASE WHEN c.fileid IS NULL THEN 'missing' ELSE 'empty' END AS problem
FROM listing l LEFT JOIN file_contents c USING (fileid)
WHERE c.fileid IS NULL OR octet_length(c.content) = 0
"""
DUPLICATE_PHOTOS = """
WITH h AS (SELECT fileid, sha256(content) AS sha FROM file_contents WHERE octet_length(content) > 0)
SELECT sha AS sha256, fileid, count(*) OVER (PARTITION BY sha) AS group_size FROM h
QUALIFY group_size >= 2
"""
PRODUCT_IMAGES = _with(LOT_CLASSES_CTE, LISTING_CTE) + """
SELECT p.sheet, p.handle, p.number, l.fileid, l.filename
FROM products p LEFT JOIN listing l ON l.rootfolder = p.sheet AND l.foldername = p.number
"""
LOTS_WITHOUT_IMAGES = _with(LOT_CLASSES_CTE, LISTING_CTE) + """
SELECT p.sheet, p.row_no, p.handle, p.number FROM products p
WHERE NOT EXISTS (SELECT 1 FROM listing l WHERE l.rootfolder = p.sheet AND l.foldername = p.number)
"""
ORPHAN_IMAGE_FOLDERS = _with(LISTING_CTE) + """
SELECT rootfolder, foldername, count(*) AS files FROM listing l
WHERE NOT EXISTS (SELECT 1 FROM lot_rows r WHERE r.sheet = l.rootfolder AND r.lot_number = l.foldername)
GROUP BY rootfolder, foldername
"""
RESOLVE_ROOT = """
WITH nodes AS (SELECT DISTINCT * FROM folder_nodes),
wanted AS (SELECT DISTINCT sheet AS name FROM lot_rows UNION SELECT 'Nowhere')
SELECT name, max(id) AS id, count(DISTINCT id) AS matches FROM nodes
WHERE is_folder AND name IN (SELECT name FROM wanted) GROUP BY name
"""
FOLDER_PATHS = """
WITH RECURSIVE nodes AS (SELECT DISTINCT * FROM folder_nodes),
walk(id, path, depth, root_name, is_folder, top_id) AS (
  SELECT id, name, 0, CAST(NULL AS VARCHAR), is_folder, id FROM nodes WHERE parent_id IS NULL
  UNION ALL
  SELECT c.id, w.path || '/' || c.name, w.depth + 1, coalesce(w.root_name, c.name), c.is_folder, w.top_id
  FROM walk w JOIN nodes c ON c.parent_id = w.id WHERE c.id <> w.top_id)
SELECT id, path, CAST(depth AS INTEGER) AS depth, root_name, is_folder FROM walk
"""
_ROOT_WALK = """
WITH RECURSIVE nodes AS (SELECT DISTINCT * FROM folder_nodes),
top_ids AS (SELECT id FROM nodes WHERE parent_id IS NULL AND name = 'Paintings' AND is_folder),
roots AS (SELECT id, name, modified_at FROM nodes WHERE is_folder AND parent_id IN (SELECT id FROM top_ids)),
walk(root_id, id) AS (
  SELECT id, id FROM roots
  UNION ALL
  SELECT w.root_id, c.id FROM walk w JOIN nodes c ON c.parent_id = w.id WHERE c.id <> w.root_id)
"""
ROOT_SIZES = _ROOT_WALK + """
SELECT r.id, r.name,
  count(n.id) FILTER (WHERE NOT n.is_folder AND w.id <> w.root_id) AS files,
  count(n.id) FILTER (WHERE n.is_folder AND w.id <> w.root_id) AS folders,
  coalesce(sum(coalesce(n.size_bytes, 0)) FILTER (WHERE NOT n.is_folder AND w.id <> w.root_id), 0) AS bytes
FROM roots r JOIN walk w ON w.root_id = r.id JOIN nodes n ON n.id = w.id GROUP BY r.id, r.name
"""
CHANGED_ROOTS = _ROOT_WALK + """
SELECT r.id, r.name, count(DISTINCT n.id) AS changed, max(n.modified_at) AS latest
FROM roots r JOIN walk w ON w.root_id = r.id JOIN nodes n ON n.id = w.id
WHERE n.modified_at > TIMESTAMPTZ '2022-06-30 00:00:00+00'
GROUP BY r.id, r.name
"""
DUPLICATE_FOLDER_NAMES = """
SELECT parent_id, name, count(DISTINCT id) AS folders, max(id) AS kept_id
FROM folder_nodes WHERE is_folder GROUP BY parent_id, name HAVING count(DISTINCT id) >= 2
"""
UNMATCHED_ROOTS = """
WITH nodes AS (SELECT DISTINCT * FROM folder_nodes),
top_ids AS (SELECT id FROM nodes WHERE parent_id IS NULL AND name = 'Paintings' AND is_folder),
roots AS (SELECT DISTINCT name FROM nodes WHERE is_folder AND parent_id IN (SELECT id FROM top_ids)),
sheets AS (SELECT DISTINCT sheet AS name FROM lot_rows)
SELECT name, 'sheet_without_root' AS side FROM sheets WHERE name NOT IN (SELECT name FROM roots)
UNION ALL
SELECT name, 'root_without_sheet' FROM roots WHERE name NOT IN (SELECT name FROM sheets)
"""
STORE_HANDLE_INDEX = """
SELECT handle, max(id) AS id, count(*) AS rows, count(DISTINCT id) AS ids FROM store_products GROUP BY handle
"""
SYNC_PLAN = _with(LOT_CLASSES_CTE, LISTING_CTE) + """
, photos AS (SELECT rootfolder AS sheet, foldername AS number, count(*) AS photos FROM listing GROUP BY 1, 2),
store AS (SELECT handle, max(id) AS id FROM store_products GROUP BY handle)
SELECT pr.sheet, pr.handle, CASE WHEN s.id IS NULL THEN 'create' ELSE 'update' END AS action, s.id AS store_id,
       pr.tags, pr.price, coalesce(ph.photos, 0) AS photos
FROM products pr LEFT JOIN photos ph ON ph.sheet = pr.sheet AND ph.number = pr.number
LEFT JOIN store s ON s.handle = pr.handle
"""
SYNC_SUMMARY_BY_SHEET = _with(LOT_CLASSES_CTE, LISTING_CTE) + """
, store AS (SELECT DISTINCT handle FROM store_products)
SELECT s.sheet,
  (SELECT count(*) FROM lot_rows r WHERE r.sheet = s.sheet) AS rows,
  (SELECT count(*) FROM rej WHERE rej.sheet = s.sheet AND reasons IS NOT NULL) AS rejected,
  (SELECT count(*) FROM products p WHERE p.sheet = s.sheet) AS accepted,
  (SELECT count(*) FROM products p WHERE p.sheet = s.sheet AND p.handle NOT IN (SELECT handle FROM store)) AS creates,
  (SELECT count(*) FROM products p WHERE p.sheet = s.sheet AND p.handle IN (SELECT handle FROM store)) AS updates,
  (SELECT count(*) FROM products p WHERE p.sheet = s.sheet AND NOT EXISTS (
     SELECT 1 FROM listing l WHERE l.rootfolder = p.sheet AND l.foldername = p.number)) AS without_images,
  (SELECT count(*) FROM products p WHERE p.sheet = s.sheet AND p.tags = '') AS without_tags
FROM (SELECT DISTINCT sheet FROM lot_rows) s
"""
_STORE = "store AS (SELECT DISTINCT id, handle, title, body_html, product_type, tags, vendor, price, updated_at FROM store_products)"
CATALOG_UPSERT = _with(LOT_CLASSES_CTE, _STORE) + """
, inc AS (SELECT * FROM products WHERE sheet = 'Stock')
SELECT s.id, coalesce(s.handle, i.handle) AS handle, coalesce(s.title, i.title) AS title,
  CASE WHEN i.handle IS NOT NULL THEN i.body ELSE s.body_html END AS body_html,
  CASE WHEN i.handle IS NOT NULL THEN i.type ELSE s.product_type END AS product_type,
  CASE WHEN i.handle IS NOT NULL THEN i.tags ELSE s.tags END AS tags,
  CASE WHEN i.handle IS NOT NULL THEN i.vendor ELSE s.vendor END AS vendor,
  CASE WHEN i.handle IS NOT NULL THEN i.price ELSE s.price END AS price
FROM store s FULL JOIN inc i ON s.handle = i.handle
"""
CATALOG_DIFF = _with(LOT_CLASSES_CTE, _STORE) + """
, inc AS (SELECT * FROM products WHERE sheet = 'Stock'),
pairs AS (
  SELECT s.handle, s.id, f.field, f.old_value, f.new_value
  FROM store s JOIN inc i ON s.handle = i.handle,
  LATERAL (VALUES ('body_html', s.body_html, i.body), ('product_type', s.product_type, i.type),
                  ('tags', s.tags, i.tags), ('vendor', s.vendor, i.vendor), ('price', s.price, i.price))
    AS f(field, old_value, new_value))
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
"""
TITLE_DRIFT = _with(LOT_CLASSES_CTE, _STORE) + """
SELECT s.handle, s.id, s.title AS store_title, p.title AS sheet_title
FROM store s JOIN products p ON p.handle = s.handle AND p.sheet = 'Stock' WHERE s.title <> p.title
"""
STALE_STORE_PRODUCTS = _with(LOT_CLASSES_CTE, _STORE) + """
SELECT id, handle, title, updated_at FROM store WHERE handle NOT IN (SELECT handle FROM products)
"""
MULTI_SHEET_SYNC = _with(LOT_CLASSES_CTE, _STORE) + """
, inc AS (
  SELECT handle, arg_min(title, sheet) AS title, arg_max(body, sheet) AS body, arg_max(type, sheet) AS type,
         arg_max(tags, sheet) AS tags, arg_max(vendor, sheet) AS vendor, arg_max(price, sheet) AS price
  FROM products GROUP BY handle)
SELECT s.id, coalesce(s.handle, i.handle) AS handle, coalesce(s.title, i.title) AS title,
  CASE WHEN i.handle IS NOT NULL THEN i.body ELSE s.body_html END AS body_html,
  CASE WHEN i.handle IS NOT NULL THEN i.type ELSE s.product_type END AS product_type,
  CASE WHEN i.handle IS NOT NULL THEN i.tags ELSE s.tags END AS tags,
  CASE WHEN i.handle IS NOT NULL THEN i.vendor ELSE s.vendor END AS vendor,
  CASE WHEN i.handle IS NOT NULL THEN i.price ELSE s.price END AS price
FROM store s FULL JOIN inc i ON s.handle = i.handle
"""
ORPHAN_STORE_IMAGES = """
SELECT DISTINCT handle, image_position, filename FROM store_images
WHERE handle NOT IN (SELECT handle FROM store_products)
"""
COLLECTION_SCOPE = """
SELECT l.id, l.title, c.published_scope FROM collection_listings l LEFT JOIN custom_collections c USING (id)
"""
HEADER_BINDING_REPORT = """
WITH sheets AS (SELECT DISTINCT sheet FROM sheet_cells),
hdr AS (
  SELECT sheet, [cell_01, cell_02, cell_03, cell_04, cell_05, cell_06, cell_07, cell_08, cell_09, cell_10, cell_11] AS cells
  FROM sheet_cells WHERE row_no = 1),
fields AS (SELECT * FROM (VALUES ('Lot Number'), ('Lot Title'), ('Lot Description'), ('Reserve'), ('Genres')) t(field))
SELECT s.sheet, f.field,
  CAST((SELECT max(i) FROM range(1, 12) r(i) WHERE h.cells[i] = f.field) AS INTEGER) AS position,
  CAST(coalesce((SELECT count(*) FROM range(1, 12) r(i) WHERE h.cells[i] = f.field), 0) AS INTEGER) AS matches
FROM sheets s CROSS JOIN fields f LEFT JOIN hdr h ON h.sheet = s.sheet
"""
SHEET_INGEST = """
WITH hdr AS (
  SELECT sheet, [cell_01, cell_02, cell_03, cell_04, cell_05, cell_06, cell_07, cell_08, cell_09, cell_10, cell_11] AS cells
  FROM sheet_cells WHERE row_no = 1),
pos AS (
  SELECT sheet,
    (SELECT max(i) FROM range(1, 12) r(i) WHERE cells[i] = 'Lot Number') AS p_num,
    (SELECT max(i) FROM range(1, 12) r(i) WHERE cells[i] = 'Lot Title') AS p_title,
    (SELECT max(i) FROM range(1, 12) r(i) WHERE cells[i] = 'Lot Description') AS p_desc,
    (SELECT max(i) FROM range(1, 12) r(i) WHERE cells[i] = 'Reserve') AS p_res,
    (SELECT max(i) FROM range(1, 12) r(i) WHERE cells[i] = 'Genres') AS p_gen
  FROM hdr),
rows AS (
  SELECT sheet, row_no,
    [cell_01, cell_02, cell_03, cell_04, cell_05, cell_06, cell_07, cell_08, cell_09, cell_10, cell_11] AS cells
  FROM sheet_cells WHERE row_no >= 2)
SELECT r.sheet, r.row_no, r.cells[p.p_num] AS lot_number, r.cells[p.p_title] AS lot_title,
       r.cells[p.p_desc] AS lot_description, r.cells[p.p_res] AS reserve, r.cells[p.p_gen] AS genres
FROM rows r JOIN pos p USING (sheet)
WHERE p.p_num IS NOT NULL AND p.p_title IS NOT NULL AND p.p_desc IS NOT NULL AND p.p_res IS NOT NULL
  AND p.p_gen IS NOT NULL
"""
COLLECTION_NAMES = _with(LOT_CLASSES_CTE) + r"""
, cased AS (
  SELECT array_to_string(list_transform(regexp_extract_all(type, '\p{L}+|\P{L}+'),
           lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END),
         '') AS title
  FROM products WHERE type <> '')
SELECT title, count(*) AS products FROM cased GROUP BY title
"""
MISSING_COLLECTIONS = _with(LOT_CLASSES_CTE) + r"""
, cased AS (
  SELECT DISTINCT array_to_string(list_transform(regexp_extract_all(type, '\p{L}+|\P{L}+'),
           lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END),
         '') AS title
  FROM products WHERE type <> '')
SELECT title FROM cased WHERE title NOT IN (SELECT title FROM collection_listings)
"""
PRODUCT_PAYLOAD = _with(LOT_CLASSES_CTE) + """
SELECT p.handle,
  CASE WHEN p.handle IN (SELECT handle FROM store_products) THEN NULL ELSE p.title END AS title,
  p.body AS body_html, p.type AS product_type, p.tags, p.vendor, [{'price': p.price}] AS variants
FROM products p WHERE p.sheet = 'Stock'
"""

DAILY_PHOTO_UPLOADS = """
WITH files AS (SELECT DISTINCT id, modified_at, size_bytes FROM folder_nodes WHERE NOT is_folder)
SELECT CAST(modified_at AS DATE) AS day, count(*) AS files, coalesce(sum(coalesce(size_bytes, 0)), 0) AS bytes
FROM files GROUP BY 1
"""

def _translit_sql(column: str) -> str:
    from easel.functions.text import TRANSLIT
    expr = column
    for ru, lat in TRANSLIT.items():
        expr = f"replace({expr}, '{ru}', '{lat.replace(chr(39), chr(39) * 2)}')"
        cap = lat[:1].upper() + lat[1:]
        expr = f"replace({expr}, '{ru.upper()}', '{cap.replace(chr(39), chr(39) * 2)}')"
    return expr


LATIN_FILENAMES = (
    "SELECT name, " + _translit_sql("name") + " AS latin FROM (SELECT DISTINCT name FROM folder_nodes WHERE NOT is_folder)"
)
IMAGE_REPLACE = _with(LOT_CLASSES_CTE) + """
, nodes AS (SELECT DISTINCT * FROM folder_nodes),
inc AS (SELECT * FROM products WHERE sheet = 'Stock'),
roots AS (SELECT name AS sheet, max(id) AS root_id FROM nodes WHERE is_folder AND name IN (SELECT sheet FROM inc) GROUP BY 1),
lots AS (SELECT parent_id AS root_id, name AS number, max(id) AS lot_id FROM nodes
         WHERE is_folder AND parent_id IN (SELECT root_id FROM roots) GROUP BY 1, 2),
files AS (SELECT parent_id AS lot_id, name, id FROM nodes WHERE NOT is_folder),
fresh AS (
  SELECT i.handle, CAST(row_number() OVER (PARTITION BY i.sheet, i.handle ORDER BY f.name, f.id) AS INTEGER) AS image_position,
         """ + _translit_sql("f.name") + """ AS filename
  FROM inc i JOIN roots r ON r.sheet = i.sheet JOIN lots l ON l.root_id = r.root_id AND l.number = i.number
  JOIN files f ON f.lot_id = l.lot_id)
SELECT * FROM fresh
UNION ALL
SELECT DISTINCT handle, image_position, filename FROM store_images WHERE handle NOT IN (SELECT handle FROM inc)
"""
_INDEX_ROOTS = """
pool AS (SELECT rootfolder AS name FROM image_index UNION SELECT name FROM top_names UNION SELECT 'Stock'),
refreshed AS (SELECT DISTINCT name FROM pool WHERE name = 'Stock' OR starts_with(name, 'Auction')),
chosen_r AS (SELECT name, max(id) AS id FROM nodes WHERE is_folder AND name IN (SELECT name FROM refreshed) GROUP BY name),
walk_r(root_name, root_id, id, name, depth) AS (
  SELECT name, id, id, name, 0 FROM chosen_r
  UNION ALL
  SELECT w.root_name, w.root_id, c.id, c.name, w.depth + 1
  FROM walk_r w JOIN nodes c ON c.parent_id = w.id WHERE c.is_folder AND c.id <> w.root_id),
fresh AS (
  SELECT w.root_name AS rootfolder, w.name AS foldername, w.id AS folderid, f.name AS filename, f.id AS fileid
  FROM walk_r w JOIN nodes f ON f.parent_id = w.id WHERE NOT f.is_folder AND w.depth >= 1)
"""
IMAGE_INDEX_REFRESH = _with(LISTING_CTE, _INDEX_ROOTS) + """
SELECT * FROM image_index WHERE rootfolder NOT IN (SELECT name FROM refreshed)
UNION ALL SELECT * FROM fresh
"""
INDEX_DRIFT = _with(LISTING_CTE) + """
, roots AS (SELECT DISTINCT rootfolder AS name FROM image_index),
chosen_d AS (SELECT name, max(id) AS id FROM nodes WHERE is_folder AND name IN (SELECT name FROM roots) GROUP BY name),
walk_d(root_name, root_id, id, name, depth) AS (
  SELECT name, id, id, name, 0 FROM chosen_d
  UNION ALL
  SELECT w.root_name, w.root_id, c.id, c.name, w.depth + 1
  FROM walk_d w JOIN nodes c ON c.parent_id = w.id WHERE c.is_folder AND c.id <> w.root_id),
fresh AS (
  SELECT w.root_name AS rootfolder, w.name AS foldername, w.id AS folderid, f.name AS filename, f.id AS fileid
  FROM walk_d w JOIN nodes f ON f.parent_id = w.id WHERE NOT f.is_folder AND w.depth >= 1)
SELECT coalesce(f.fileid, o.fileid) AS fileid,
  CASE WHEN o.fileid IS NULL THEN 'added' WHEN f.fileid IS NULL THEN 'removed' ELSE 'changed' END AS status,
  CASE WHEN f.fileid IS NOT NULL THEN f.rootfolder ELSE o.rootfolder END AS rootfolder,
  CASE WHEN f.fileid IS NOT NULL THEN f.foldername ELSE o.foldername END AS foldername,
  CASE WHEN f.fileid IS NOT NULL THEN f.filename ELSE o.filename END AS filename
FROM fresh f FULL JOIN image_index o ON f.fileid = o.fileid
WHERE o.fileid IS NULL OR f.fileid IS NULL OR f.rootfolder IS DISTINCT FROM o.rootfolder
   OR f.foldername IS DISTINCT FROM o.foldername OR f.folderid IS DISTINCT FROM o.folderid
   OR f.filename IS DISTINCT FROM o.filename
"""
NEAR_MISS_IMAGE_FOLDERS = _with(LISTING_CTE) + r"""
, orphans AS (
  SELECT DISTINCT rootfolder, foldername FROM listing l
  WHERE NOT EXISTS (SELECT 1 FROM lot_rows r WHERE r.sheet = l.rootfolder AND r.lot_number = l.foldername)),
lots AS (SELECT DISTINCT sheet, lot_number FROM lot_rows WHERE lot_number IS NOT NULL)
SELECT o.rootfolder, o.foldername, l.sheet, l.lot_number FROM orphans o JOIN lots l
  ON lower(trim(o.rootfolder)) = lower(trim(l.sheet))
 AND coalesce(nullif(ltrim(lower(trim(o.foldername)), '0'), ''), '0')
   = coalesce(nullif(ltrim(lower(trim(l.lot_number)), '0'), ''), '0')
"""
INTAKE_PRODUCTS = _with(LOT_CLASSES_CTE.replace("FROM lot_rows", "FROM ingested")
                        .replace("ext AS (", "ingested AS (" + SHEET_INGEST.strip() + "),\next AS (", 1)) + (
    "SELECT sheet, row_no, handle, number, title, body, type, tags, price, ordinal, vendor FROM products"
)

# Job name -> statement, for every job whose result the SQL states exactly.
REFERENCE_SQL = {
    "product_frame": PRODUCT_FRAME,
    "unique_handles": UNIQUE_HANDLES,
    "rejected_lots": REJECTED_LOTS,
    "sheet_catalog": SHEET_CATALOG,
    "description_fields": DESCRIPTION_FIELDS,
    "tag_lookup": TAG_LOOKUP,
    "tag_conflicts": TAG_CONFLICTS,
    "untagged_genres": UNTAGGED_GENRES,
    "duplicate_lot_numbers": DUPLICATE_LOT_NUMBERS,
    "handle_collisions": HANDLE_COLLISIONS,
    "frequent_titles": FREQUENT_TITLES,
    "export_preview": EXPORT_PREVIEW,
    "stock_by_genre": STOCK_BY_GENRE,
    "image_listing": IMAGE_LISTING,
    "image_folders": IMAGE_FOLDERS,
    "image_manifest": IMAGE_MANIFEST,
    "image_bytes": IMAGE_BYTES,
    "unreadable_images": UNREADABLE_IMAGES,
    "duplicate_photos": DUPLICATE_PHOTOS,
    "product_images": PRODUCT_IMAGES,
    "lots_without_images": LOTS_WITHOUT_IMAGES,
    "orphan_image_folders": ORPHAN_IMAGE_FOLDERS,
    "resolve_root": RESOLVE_ROOT,
    "folder_paths": FOLDER_PATHS,
    "root_sizes": ROOT_SIZES,
    "changed_roots": CHANGED_ROOTS,
    "duplicate_folder_names": DUPLICATE_FOLDER_NAMES,
    "unmatched_roots": UNMATCHED_ROOTS,
    "store_handle_index": STORE_HANDLE_INDEX,
    "sync_plan": SYNC_PLAN,
    "sync_summary_by_sheet": SYNC_SUMMARY_BY_SHEET,
    "catalog_upsert": CATALOG_UPSERT,
    "catalog_diff": CATALOG_DIFF,
    "title_drift": TITLE_DRIFT,
    "stale_store_products": STALE_STORE_PRODUCTS,
    "multi_sheet_sync": MULTI_SHEET_SYNC,
    "orphan_store_images": ORPHAN_STORE_IMAGES,
    "collection_scope": COLLECTION_SCOPE,
    "header_binding_report": HEADER_BINDING_REPORT,
    "sheet_ingest": SHEET_INGEST,
    "collection_names": COLLECTION_NAMES,
    "missing_collections": MISSING_COLLECTIONS,
    "product_payload": PRODUCT_PAYLOAD,
    "latin_filenames": LATIN_FILENAMES,
    "image_replace": IMAGE_REPLACE,
    "image_index_refresh": IMAGE_INDEX_REFRESH,
    "index_drift": INDEX_DRIFT,
    "near_miss_image_folders": NEAR_MISS_IMAGE_FOLDERS,
    "intake_products": INTAKE_PRODUCTS,
}
