"""Synthetic site scan pages with deliberately irregular or malformed markup."""

from tests.tables import page, make_site_url

# Three near matches precede the target dropdown, and a second valid match follows it.
MENUS_HTML = """
<!-- <select name="lokacija"><option>u komentaru</select> -->
<script>x = '<select name="lokacija"><option>u skripti</select>'</script>
<select data-name="lokacija" title=' name="lokacija" ' name="Lokacija"><option>druga</select>
<SELECT id="a>b" NAME = lokacija>
  <option value="">Odaberi lokaciju</option><option value=1>&nbsp;</option>
  <optgroup label="g">
    <OPTION data-value="x" Value='a"&amp;b' selected>&Zcaron;ulmin <b>&#268;</b> 1 < 2
    <option>Bez vrijednosti
  </optgroup> iza
  <option value=7/8>Morvica</option> iza
</SELECT>
<select name="lokacija"><option>kasnija</option></select>"""

LINKS_HTML = """
<a href="/a.csv"><a href="/a.csv"><a href="https://x.example/b.csv">
<a href="/c.CSV"><a href='/d.csv'>"""

SCRIPTS_HTML = """
<script src="a.js"></script>
<script>a = "Trg 1 Morvica"</script>
<SCRIPT type='x'>LOCATION = [
  'Trg Žulmin', "Trg Žulmin", 'Brelgrad Trg', 'Supermarket &amp;\nTesnovar ", 'trg Morvica'
]</SCRIPT>"""


def price_pages():
    truncated_html = "<select name='lokacija'><option>odrezan"
    return [
        *(
            page("main", body)
            for body in (MENUS_HTML + LINKS_HTML, SCRIPTS_HTML, None, truncated_html)
        ),
        *(
            page("folder", body)
            for body in ('<a href="a.csv"><a href="http://b.csv">', None)
        ),
    ]


def robots_and_sitemaps():
    site = make_site_url("borvik")

    def make_sitemap(name, *children, extra="", **fields):
        locs = "".join(
            f"<s:sitemap><s:loc> {site}/{child}\n</s:loc></s:sitemap>"
            for child in children
        )
        body = f'<i xmlns:s="urn:s">{locs}{extra}</i>'
        return page("sitemap", body, url=f"{site}/{name}", **fields)

    links = """<url><loc>a.csv?x=1&amp;y=%20</loc><loc>B.CSV</loc><loc/>
        <loc><![CDATA[c.csv]]></loc></url>"""
    blank_entry = "<sitemap><loc> </loc></sitemap>"
    robots_txt = f"SITEMAP:{site}/0\r\n# sitemap: \n {site}/3 Sitemap: x\nSitemap: {site}/0\nSitemap:"
    return [
        page("robots", robots_txt),
        page("robots", f"Sitemap: {site}/9", "cedrun"),
        page("robots", None),
        # Deeply nested sitemaps, each with a circular reference to the first.
        *(make_sitemap(index, index + 1, 0) for index in range(10)),
        make_sitemap(
            10, "cut", "html", "untyped", "absent", 5, extra=links + blank_entry
        ),
        make_sitemap("cut", 1, extra=links + "<"),
        make_sitemap("html", extra=links, content_type="text/html"),
        make_sitemap("untyped", extra=links, content_type=None),
        make_sitemap("unreached", extra=links),
    ]
